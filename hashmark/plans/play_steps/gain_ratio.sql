SELECT *, yards_gained / distance AS yards_dist FROM ${mirror_overrun}
