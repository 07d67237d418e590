"""Fourth-down recommendations that maximize the offense's win probability.

Each choice leads to one or two game states. Conversion, field goal and punt models predict those
outcomes, and a win probability model that also uses the expected points grid scores each state.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.analytics.expected_points import (
    GRID_KEYS,
    first_down_at,
    situation_struct,
    with_expected_points,
)
from hashmark.analytics.fourth_downs import call, is_decision
from hashmark.analytics.plays import current
from hashmark.functions import football
from hashmark.functions.numbers import clamp, value_where, wide
from hashmark.models import features
from hashmark.models.base import ChanceModel, LinearModel
from hashmark.models.games import (
    WinProbabilityModel,
    game_state,
    time_remaining_weight,
    with_outcome,
)
from hashmark.operators.joins import lookup
from hashmark.operators.nested import stack
from hashmark.operators.series import SeriesSpec, with_next
from hashmark.storage import materialize

CHOICES = ("kick", "punt", "go")

# Starting yard lines after a score and after a touchback, and the net yards of a typical punt.
_KICKOFF_YARD = 25
_TOUCHBACK_YARD = 20
_NET_PUNT = 40
# Field goal attempts from behind this yard line exceed 65 yards and are assumed to miss.
_MIN_FIELD_GOAL_YARD_LINE = 52
# Win probabilities within this tolerance are tied, as the models cannot distinguish them.
TIE_TOLERANCE = 1e-4


class ConversionModel(ChanceModel):
    """Predicts the probability that a third- or fourth-down run or pass reaches the line to gain."""

    label = "converted"
    prediction = "conversion_chance"

    @staticmethod
    def features() -> dict[str, Column]:
        return {
            "distance": features.distance() / 10,
            "log_distance": features.log_distance(),
            "near_goal": features.field_position() >= 0.8,
        }


class FieldGoalModel(ChanceModel):
    """Predicts the probability that a field goal attempt succeeds."""

    label = "kick_good"
    prediction = "kick_chance"

    @staticmethod
    def features() -> dict[str, Column]:
        return {"field": 4 * features.field_position()}

    def predict(self) -> Column:
        return F.when(
            _is_in_field_goal_range(F.col("yard_line")), super().predict()
        ).otherwise(0.0)


class PuntModel(LinearModel):
    """Predicts how many yards beyond the baseline punt yard line the opponent starts."""

    label = "punt_return"
    prediction = "expected_punt_return"

    @staticmethod
    def features() -> dict[str, Column]:
        return {"field": F.least(features.field_position(), F.lit(0.3))}


class FieldAwareWinModel(WinProbabilityModel):
    """Win probability model with the grid's expected ``points`` as an additional feature."""

    @staticmethod
    def features() -> dict[str, Column]:
        points = clamp(F.coalesce("points", F.lit(0.0)), -7.0, 7.0) / 14
        return {
            **WinProbabilityModel.features(),
            "urgent_points": points * time_remaining_weight(),
            "urgent_off_grid": F.col("points").isNull().cast("int")
            * time_remaining_weight(),
        }


@dataclass(frozen=True)
class FourthDownAdvisor:
    """Recommends fourth-down calls using four fitted models and the expected points grid."""

    conversion: ConversionModel
    field_goal: FieldGoalModel
    punt: PuntModel
    winning: FieldAwareWinModel
    grid: DataFrame

    @classmethod
    def fit(cls, snaps: DataFrame, games: DataFrame, grid: DataFrame) -> Self:
        """Fit all four models on the output of ``current_snaps`` and the game listings."""
        attempts = materialize(_late_downs(snaps))
        valid_snaps = snaps.filter(
            football.is_regulation() & football.lead().isNotNull()
        )
        states = _with_predicted_points(with_outcome(valid_snaps, games), grid)
        return cls(
            ConversionModel.fit(attempts.filter(F.col("call") == "go")),
            FieldGoalModel.fit(attempts.filter(F.col("call") == "kick")),
            PuntModel.fit(
                attempts.filter(F.col("call") == "punt").dropna(subset=PuntModel.label)
            ),
            FieldAwareWinModel.fit(states),
            grid,
        )

    def advise(self, snaps: DataFrame) -> DataFrame:
        """Return each fourth down's win probabilities, recommended call and win probability lost.

        Out-of-range field goals are never recommended. Ties go to the team's actual call, then to
        kick, punt and go, in that order. All of these outputs are null outside regulation or
        without a score or a valid yard line, where the models do not apply.
        """
        success_probs = {
            "converts": self.conversion.predict(),
            "scores": self.field_goal.predict(),
        }
        context_columns = {
            "team": F.col("offense"),
            "to_go": F.col("distance"),
            "spot": F.col("yard_line"),
            "lead": football.lead(),
            "choice": F.col("call"),
        }
        group_keys = ["play_id", "game_id", "year", "period", *context_columns]
        decisions = snaps.filter("is_decision").withColumns(
            success_probs | context_columns
        )
        outcomes = decisions.select(
            *group_keys, *success_probs, "clock", self._outcomes()
        )

        def win_prob_after(outcome: str) -> Column:
            win_prob = F.col(self.winning.prediction)
            team_win_prob = F.when(F.col("keeps_ball"), win_prob).otherwise(
                1 - win_prob
            )
            return value_where(F.col("kind") == outcome, team_win_prob)

        def expected_win_prob(prob_col: str, outcome: str) -> Column:
            return F.max(prob_col) * win_prob_after(outcome) + (
                1 - F.max(prob_col)
            ) * win_prob_after("failure")

        is_valid = (
            football.is_regulation()
            & F.col("lead").isNotNull()
            & F.col("spot").between(1, 99)
        )
        scored = (
            self.winning.score(_with_predicted_points(outcomes, self.grid))
            .groupBy(*group_keys)
            .agg(
                F.when(is_valid, expected_win_prob("converts", "conversion")).alias(
                    "go_win_chance"
                ),
                F.when(is_valid, expected_win_prob("scores", "field_goal")).alias(
                    "kick_win_chance"
                ),
                F.when(is_valid, win_prob_after("punt")).alias("punt_win_chance"),
            )
        )
        choices = F.lit(list(CHOICES))
        actual_choice = F.col("choice")
        win_probs = F.map_from_arrays(
            choices, F.array(*(f"{name}_win_chance" for name in CHOICES))
        )
        feasible_choices = F.filter(
            choices,
            lambda name: (name != "kick") | _is_in_field_goal_range(F.col("spot")),
        )
        max_win_prob = F.array_max(
            F.transform(feasible_choices, lambda name: win_probs[name])
        )
        best_choices = F.filter(
            feasible_choices,
            lambda name: win_probs[name] > max_win_prob - TIE_TOLERANCE,
        )
        advice = F.when(
            F.array_contains(best_choices, actual_choice), actual_choice
        ).otherwise(F.get(best_choices, 0))
        # With no decided games to train on, all choices score the same, so leave the advice null.
        recommendations = scored.withColumn(
            "advice", F.when(F.lit(bool(self.winning.weights)), advice)
        )
        win_prob_lost = win_probs[F.col("advice")] - win_probs[actual_choice]
        return recommendations.withColumn(
            "win_chance_lost", F.when(win_prob_lost < 0, 0.0).otherwise(win_prob_lost)
        )

    def _outcomes(self) -> Column:
        """Return a generator expression that emits the game state after each possible outcome."""
        yard_line = clamp(wide("yard_line"), 1, 99)
        line_to_gain = yard_line + F.greatest("distance", F.lit(1))
        is_touchdown = line_to_gain >= 100
        punt_yard_line = clamp(
            F.round(_baseline_punt_yard_line() + self.punt.predict()), 1, 99
        )
        return stack(
            conversion=_first_down_state(
                F.when(is_touchdown, _KICKOFF_YARD).otherwise(line_to_gain),
                keeps_ball=~is_touchdown,
                points=is_touchdown.cast("int") * 7,
            ),
            field_goal=_first_down_state(F.lit(_KICKOFF_YARD), points=3),
            failure=_first_down_state(100 - yard_line),
            punt=_first_down_state(punt_yard_line),
        )


def current_snaps(plays: DataFrame) -> DataFrame:
    """Materialize the current version of each run, pass, punt and field goal with its game state."""
    kept_possession = football.has_type(
        "Rush", "Pass Reception", "Fumble Recovery (Own)"
    )
    gained_first_down = kept_possession & (F.col("yards_gained") >= F.col("distance"))
    converted = football.has_type(*football.TOUCHDOWN_TYPES) | gained_first_down
    snaps = current(
        plays,
        "game_id",
        "year",
        "offense",
        *game_state(),
        call().alias("call"),
        is_decision().alias("is_decision"),
        converted.cast("int").alias("converted"),
        football.has_type("Field Goal Good").cast("int").alias("kick_good"),
        where=call().isNotNull(),
    )
    return materialize(snaps)


def with_team_totals(recommendations: DataFrame) -> DataFrame:
    """Add the decision count and total win probability lost for each team and season."""
    recommendations = materialize(recommendations)
    totals = recommendations.groupBy("year", "team").agg(
        F.count("*").alias("team_decisions"),
        F.sum("win_chance_lost").alias("team_win_chance_lost"),
    )
    return lookup(recommendations, totals, ["year", "team"])


def _is_in_field_goal_range(yard_line: Column) -> Column:
    return yard_line >= _MIN_FIELD_GOAL_YARD_LINE


def _first_down_state(
    yard_line: Column, keeps_ball: Column | bool = False, points: Column | int = 0
) -> dict[str, Column]:
    """Return the game state at the next first down, relative to the team then in possession."""
    keeps_ball = F.lit(keeps_ball)
    team_score = wide("offense_score") + points
    opponent_score = wide("defense_score")
    return {
        "keeps_ball": keeps_ball,
        "offense_score": F.when(keeps_ball, team_score).otherwise(opponent_score),
        "defense_score": F.when(keeps_ball, opponent_score).otherwise(team_score),
        "venue": F.when(keeps_ball, F.col("venue")).otherwise(-F.col("venue")),
        **{name: first_down_at(yard_line)[name] for name in GRID_KEYS},
    }


def _with_predicted_points(states: DataFrame, grid: DataFrame) -> DataFrame:
    return with_expected_points(
        states, grid, points=situation_struct(*map(F.col, GRID_KEYS))
    )


def _baseline_punt_yard_line() -> Column:
    return F.greatest(100 - _NET_PUNT - wide("yard_line"), F.lit(_TOUCHBACK_YARD))


def _late_downs(snaps: DataFrame) -> DataFrame:
    """Return valid third and fourth downs, deriving ``punt_return`` from the game's next snap."""
    series_spec = SeriesSpec.numbered(snaps, ["game_id"], "play_id")
    opponent_received = (F.col("next.offense") != F.col("offense")) & F.col(
        "next.yard_line"
    ).between(1, 99)
    punt_return = F.when(
        opponent_received, F.col("next.yard_line") - _baseline_punt_yard_line()
    )
    return (
        with_next(snaps, series_spec, next=F.struct("offense", "yard_line"))
        .filter(F.col("down").isin(3, 4) & F.col("yard_line").between(1, 99))
        .dropna(subset=["distance", "converted"])
        .withColumn("punt_return", punt_return)
        .select(
            "call", "distance", "yard_line", "converted", "kick_good", "punt_return"
        )
    )
