SELECT *, contains(play_text, 'run')::INT AS run_attempt FROM ${forced_failure}
