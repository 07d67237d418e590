"""End-to-end job tests on small inputs with hand-computed results. All test data is synthetic."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from hashmark.plans import all_jobs
from tests.builders import NAN, WEEK, at, game, line, play, response, write_feeds
from tests.compare import collect_dicts


class JobCase(NamedTuple):
    """A job's input feeds and its complete expected output rows, in any order."""

    feeds: dict
    rows: list


def failed_play(play_id, **overrides):
    return play(play_id, yards_gained=0, ppa=-1.0, **overrides)


def away_team_play(play_id, **overrides):
    return play(play_id, **{"offense": "B", "defense": "A", **overrides})


def fourth_down_play(play_id, play_type, **overrides):
    return play(play_id, **{"down": 4, "play_type": play_type, **overrides})


def credit(play_id, player_id, stat_type_id, stat=1, game_id=1):
    ids = {"play_id": play_id, "game_id": game_id, "player_id": player_id}
    return {**WEEK, **ids, "stat_type_id": stat_type_id, "stat": stat}


def player_game_log(player_id, game_id=1, player=None, team=None, **stats):
    stat_entries = [{"name": name, "value": value} for name, value in stats.items()]
    player_fields = {"player_id": player_id, "player": player, "team": team}
    return {**WEEK, "game_id": game_id, **player_fields, "stats": stat_entries}


def usage(player_id, overall, team="A", year=2019, competitive="false"):
    season_key = {"player_id": player_id, "year": year, "team": team}
    return {
        **season_key,
        "exclude_garbage_time": competitive,
        "usage": {"overall": overall},
    }


def recruit(recruit_id, position, rating, player_id=None):
    profile = {"position": position, "rating": rating, "player_id": player_id}
    return {
        "recruit_id": recruit_id,
        "year": 2018,
        "classification": "HighSchool",
        **profile,
    }


def chances(*win_probs, game_id=1, adjusted="false"):
    series_key = {"game_id": game_id, "spread_adjusted": adjusted}
    points = enumerate(win_probs, start=1)
    return [
        {**series_key, "play_number": n, "play_id": n, "win_prob": prob}
        for n, prob in points
    ]


def conference_fields(home, away):
    return {"home_conference": home, "away_conference": away}


WEEK_VALUES = tuple(WEEK.values())
TALENT_ROWS = [
    {"team": t, "year": 2019, "points": p} for t, p in (("A", 30.0), ("B", 10.0))
]

CASES = {
    "conference_efficiency": JobCase(
        {
            "games": [
                game(1, **conference_fields("Old", "Old"), fetched_at=at(1)),
                game(1, **conference_fields("East", "West")),
                game(2, "A", "C", **conference_fields("East", "East")),
                game(3, "D", "B", **conference_fields(None, "West")),
            ],
            "plays": [
                *[play(1)] * 2,
                failed_play(2, game_id=2, offense="C"),
                failed_play(3, game_id=3, offense="B"),
                play(4, game_id=3, offense="D"),
                play(5, offense="a"),
            ],
        },
        [
            (2019, "East", 2, 3, 2 / 3, 0.5, 1.0, 1.0),
            (2019, "West", 1, 1, 0.0, None, 0.0, 0.5),
        ],
    ),
    "situational_splits": JobCase(
        {
            "plays": [
                play(1, distance=3, yard_line=49),
                failed_play(2, distance=4, yard_line=50, play_text="pass"),
                play(3, down=3, distance=8, yard_line=80, yards_gained=10, ppa=2.0),
                play(4, down=5),
            ]
        },
        [
            (2019, "A", "all", "all", "all", 3, 2 / 3, 2 / 3, 5.0, 0.5),
            (2019, "A", "1", "all", "all", 2, 0.5, 0.5, 2.5, -0.25),
            (2019, "A", "3", "all", "all", 1, 1.0, 1.0, 10.0, 2.0),
            (2019, "A", "1", "short", "all", 1, 1.0, 1.0, 5.0, 0.5),
            (2019, "A", "1", "medium", "all", 1, 0.0, 0.0, 0.0, -1.0),
            (2019, "A", "3", "long", "all", 1, 1.0, 1.0, 10.0, 2.0),
            (2019, "A", "all", "all", "own_half", 1, 1.0, 1.0, 5.0, 0.5),
            (2019, "A", "all", "all", "far_half", 1, 0.0, 0.0, 0.0, -1.0),
            (2019, "A", "all", "all", "red_zone", 1, 1.0, 1.0, 10.0, 2.0),
        ],
    ),
    "weekly_profile_updates": JobCase(
        {
            "plays": [
                play(1),
                failed_play(2, week=3),
                failed_play(3, week=3, offense="C"),
                play(4, week=4, offense="C", ppa=2.0),
                failed_play(5, season_type="postseason"),
            ]
        },
        [
            (2019, 1, "A", 1, 1.0, 1.0, 0.5, 1.0, None),
            (2019, 3, "A", 2, 0.5, 1.0, 0.5, 1.0, -0.5),
            (2019, 3, "C", 1, 0.0, 0.5, None, None, None),
            (2019, 4, "A", 2, 0.5, 0.75, 0.5, 0.5, 0.0),
            (2019, 4, "C", 2, 0.5, 0.75, 2.0, 1.0, 0.5),
        ],
    ),
    "team_game_efficiency": JobCase(
        {
            "plays": [
                play(1),
                play(1),
                failed_play(2),
                away_team_play(3, ppa=3.0),
                failed_play(4, game_id=2),
            ]
        },
        [
            (1, "A", 3, 2 / 3, 0.0, 0.5, 1, 1.0, 3.0, 3.0),
            (1, "B", 1, 1.0, 3.0, 3.0, 3, 2 / 3, 0.0, 0.5),
            (2, "A", 1, 0.0, -1.0, None, 0, None, None, None),
            (2, "B", 0, None, None, None, 1, 0.0, -1.0, None),
        ],
    ),
    "team_standings": JobCase(
        {
            "games": [
                game(1, "A", "C", **conference_fields("East", "East")),
                game(2, "B", "C", 30, 0, **conference_fields("East", "East")),
                game(3, "A", "D", 7, 7, week=2),
                game(4, "B", "D", 0, None, week=3, **conference_fields("West", "West")),
            ]
        },
        [
            (2019, "A", "East", 1, 0, 1, 7, 0.75, 0.25, 1.0, 1),
            (2019, "B", "East", 1, 0, 0, 30, 1.0, 0.0, 1.0, 1),
            (2019, "C", "East", 0, 2, 0, -37, 0.0, 0.875, 0.0, 3),
            (2019, "D", None, 0, 0, 1, 0, 0.5, 0.75, None, None),
        ],
    ),
    "drive_summaries": JobCase(
        {
            "plays": [
                play(1, play_type="Kickoff", yard_line=65),
                play(2),
                play(3, play_type="Field Goal Missed", yards_gained=40),
                play(3, play_type="Field Goal Good", yards_gained=40, fetched_at=at(9)),
                away_team_play(
                    4, drive_number=2, period=2, play_type="Sack", yards_gained=-7
                ),
                away_team_play(5, drive_number=2, down=4),
                play(6, drive_number=2, play_type="Timeout"),
                play(
                    7, drive_number=3, play_type="Interception Return Touchdown", down=4
                ),
                play(8, drive_number=None),
            ]
        },
        [
            (1, 1, "A", 1, 30, 2, 5, "field_goal"),
            (1, 2, "B", 2, 70, 2, -2, "downs"),
            (1, 3, "A", 1, 30, 1, 0, "turnover"),
        ],
    ),
    "fourth_down_decisions": JobCase(
        {
            "plays": [
                *[fourth_down_play(1, "Punt")] * 2,
                fourth_down_play(2, "Field Goal Missed", yard_line=80),
                fourth_down_play(
                    3, "Rush", offense="B", yard_line=61, distance=25, period=5
                ),
                fourth_down_play(4, "Penalty"),
                fourth_down_play(5, "Punt", down=3),
            ]
        },
        [(2019, "A", 1, 1, 0, 0.0, 0.25), (2019, "B", 0, 0, 1, 1.0, 0.5)],
    ),
    "season_stat_leaders": JobCase(
        {
            "player_game_logs": [
                *[player_game_log(1, 1, "Al B", "Z", rec="4", rush_yds="-3")] * 3,
                player_game_log(1, 2, "Al", "Y", rec="5"),
                player_game_log(1, 3, "Al", rec="--"),
                *(player_game_log(n, rec="2") for n in range(2, 13)),
                player_game_log(13, rec="1"),
            ]
        },
        [
            (2019, "rec", 1, "Al", "Y", 9, 1),
            *((2019, "rec", n, None, None, 2, 2) for n in range(2, 13)),
        ],
    ),
    "player_efficiency": JobCase(
        {
            "plays": [
                play(1),
                play(1, ppa=2.0, fetched_at=at(9)),
                failed_play(2),
                play(3, period=5),
            ],
            "play_stats": [
                *(credit(1, 7, 2), credit(1, 7, 2), credit(1, 8, 3), credit(1, 8, 10)),
                *(
                    credit(2, 7, 4),
                    credit(2, 7, 7),
                    credit(2, 9, 5),
                    credit(2, None, 1),
                ),
                *(credit(3, 7, 1), credit(4, 7, 1)),
            ],
        },
        [
            (2019, 7, "passer", 2, 0.5, 1.0, 0.5, 2.0, 1.0),
            (2019, 9, "passer", 1, 0.0, -1.0, -1.0, None, 0.5),
            (2019, 8, "receiver", 1, 1.0, 2.0, 2.0, 2.0, 1.0),
        ],
    ),
    "reconcile_player_yards": JobCase(
        {
            "player_game_logs": [
                player_game_log(1, rush_yds=" 9 ", rec_yds="0"),
                player_game_log(2, pass_yds="20", rush_yds="--"),
                player_game_log(1, game_id=2, rush_yds="50"),
            ],
            "play_stats": [
                *(credit(1, 1, 1, 4), credit(1, 1, 1, 4), credit(2, 1, 1, 5)),
                *(
                    credit(3, 2, 2, 18),
                    credit(4, 2, 1, 3),
                    credit(5, 1, 1, 7, game_id=3),
                ),
            ],
        },
        [
            (1, 1, "rec_yds", 0, None, "log_only"),
            (1, 2, "pass_yds", 20, 18, "different"),
            (1, 2, "rush_yds", None, 3, "credits_only"),
        ],
    ),
    "garbage_time_usage_shift": JobCase(
        {
            "player_usage": [
                *(usage(1, 0.1), usage(1, 0.25), usage(1, 0.5, competitive="true")),
                *(
                    usage(2, 0.25),
                    usage(2, NAN, competitive="true"),
                    usage(2, 0.3, "B"),
                ),
                *(
                    usage(3, 0.2),
                    usage(3, 0.1, competitive="true"),
                    usage(4, 0.9, None),
                ),
            ]
        },
        [
            (2019, "A", 1, 0.25, 0.5, 0.25, 1, 1),
            (2019, "A", 2, 0.25, None, None, 1, None),
            (2019, "A", 3, 0.2, 0.1, -0.1, 3, 2),
            (2019, "B", 2, 0.3, None, None, 1, None),
        ],
    ),
    "returning_usage": JobCase(
        {
            "player_usage": [
                *(
                    usage(1, 0.4),
                    usage(1, 0.4),
                    usage(2, 0.3),
                    usage(3, 0.1),
                    usage(4, None, "B"),
                ),
                *(
                    usage(1, 0.1, "A", 2020),
                    usage(1, 0.1, "B", 2020),
                    usage(2, None, "B", 2020),
                ),
                usage(3, 0.1, "A", 2020, competitive="true"),
            ]
        },
        [(2019, "A", 1, 1, 1, 0.5, 0.375), (2019, "B", 0, 0, 1, None, None)],
    ),
    "talent_versus_performance": JobCase(
        {
            "team_recruiting": TALENT_ROWS,
            "plays": [play(1), failed_play(2, offense="B", defense="A")],
            "games": [game(1, "A", "B", 7, 7), game(2, "C", "D")],
        },
        [
            (2019, "offense_success", 2, 1.0, 0.05, -0.5),
            (2019, "defense_success", 2, -1.0, -0.05, 1.5),
            (2019, "offense_isoppp", 1, None, None, None),
            (2019, "defense_isoppp", 1, None, None, None),
            (2019, "win_share", 2, None, 0.0, 0.5),
        ],
    ),
    "recruit_outcomes": JobCase(
        {
            "player_recruiting": [
                *[recruit(1, "QB", 0.9, 1)] * 2,
                *(
                    recruit(2, "QB", 0.95, 2),
                    recruit(3, "QB", 1.0, 3),
                    recruit(4, "QB", 0.99),
                ),
                *(recruit(5, "QB", 0.8), recruit(6, None, NAN)),
            ],
            "player_usage": [
                *(
                    usage(1, 0.9, year=2017),
                    usage(1, 0.2, year=2019),
                    usage(1, 0.4, year=2020),
                ),
                *(
                    usage(2, 0.1, year=2018),
                    usage(3, None),
                    usage(3, 0.5, competitive="true"),
                ),
            ],
        },
        [
            ("QB", "top", 4, 3, 2, 0.25, 0.5),
            ("QB", "middle", 1, 0, 0, None, None),
            ("unknown", "unrated", 1, 0, 0, None, None),
        ],
    ),
    "top_swing_plays": JobCase(
        {
            "win_probability": [
                *chances(*[0.5, 0.625] * 6, 0.125, 1.0),
                *chances(0.0, 1.0, adjusted="true"),
            ],
            "plays": [
                *(play(n, play_text=None) for n in range(1, 13)),
                play(12, play_text="fumble", fetched_at=at(9)),
                play(13, game_id=2),
            ],
        },
        [
            (*WEEK_VALUES, 1, 1, 12, 12, "A", "fumble", -0.5),
            *(
                (*WEEK_VALUES, n + 1, 1, n, n, "A", None, -0.125 * (-1) ** n)
                for n in range(1, 10)
            ),
        ],
    ),
    "win_probability_calibration": JobCase(
        {
            "win_probability": [
                *chances(0.5, 1.0, 1.5, NAN) * 2,
                *chances(0.5, 0.5, 0.9, game_id=2),
                *chances(0.0, game_id=2, adjusted="true"),
                *chances(0.5, game_id=3),
            ],
            "games": [game(1), game(2, "A", "B", 0, 3), game(3, "A", "B", 3, 3)],
        },
        [
            ("false", 5, 3, 2, 0.5, 1 / 3, 0.25),
            ("false", 9, 2, 2, 0.95, 0.5, 0.405),
            ("true", 0, 1, 1, 0.0, 0.0, 0.0),
        ],
    ),
    "play_filter_audit": JobCase(
        {
            "plays": [
                *[play(1, clock={"minutes": None})] * 2,
                play(2, period=4, offense_score=20),
                play(3, period=4, offense_score=21),
                play(4, period=5, offense_score=50),
                play(5, period=5, ppa=NAN),
                play(6, home=None, ppa=None),
                play(7, play_type="Punt", ppa=None),
            ]
        },
        [
            (2019, "kept", "none", 3, 0.375),
            (2019, "garbage_time", "none", 1, 0.125),
            (2019, "period", "none", 1, 0.125),
            (2019, "missing_value", "ppa", 1, 0.125),
            (2019, "missing_value", "home", 1, 0.125),
            (2019, "play_type", "none", 1, 0.125),
        ],
    ),
    "play_keyword_audit": JobCase(
        {
            "plays": [
                play(1, play_text=text)
                for text in (
                    "Al pass",
                    "Bruno pass",
                    "Bruno\nrun",
                    "Bruno",
                    "1 Yd Run",
                    "",
                )
            ]
        },
        [(2019, "Rush", 1, 2, 1, 2, 1, 2)],
    ),
    "play_feed_audit": JobCase(
        {
            "plays": [
                *[play(1)] * 2,
                play(2, play_number=2, offense_score=14, defense_score=21),
                play(3, play_number=3, play_type="End of Game", offense_score=None),
                *(
                    play(10 + n, game_id=2, play_number=n, offense_score=n)
                    for n in (0, 2, 6)
                ),
            ],
            "games": [game(1)],
        },
        [
            (1, 3, 0, 0, True, 35, True, 35, True),
            (2, 3, 4, 3, False, 6, False, None, False),
        ],
    ),
    "pending_game_fetches": JobCase(
        {
            "games": [
                game(1),
                game(1),
                game(2),
                game(2, away_points=None, fetched_at=at(9)),
            ],
            "plays": [play(1)],
            "box_scores": [{"game_id": 2}],
            "play_stats": [credit(1, None, None)],
            "win_probability": [],
            "responses": [
                response(1, None, "box_scores", game_id=1),
                response(2, None, "box_scores", game_id=1, fetched_at=at(7)),
                response(3, None, "Win_probability", game_id=1),
            ],
        },
        [
            (1, "box_scores", *WEEK_VALUES, 2, at(7)),
            (1, "win_probability", *WEEK_VALUES, 0, None),
        ],
    ),
    "provider_accuracy": JobCase(
        {
            "games": [game(1), game(2, "A", "B", 10, 20), game(3, home_points=None)],
            "betting_lines": [
                *(line(-5, -1.0), line(-1, -4.0), line(1, -7.0)),
                *(line(-1, 3.0, game_id=2, over_under=None), line(-1, 0.0, game_id=3)),
            ],
        },
        [(2019, "P", 2, 6.5, 5.0, -2.0, 15.0)],
    ),
    "team_name_audit": JobCase(
        {
            "plays": [
                play(1),
                play(2, offense="a "),
                play(3, offense="É", defense="é"),
            ],
            "games": [game(1), game(2, "Cd", "CD")],
        },
        [("a ", 1, "A", 2), ("Cd", 1, "CD", 1)],
    ),
    "annotated_plays": JobCase(
        {
            "plays": [
                failed_play(1),
                play(1, fetched_at=at(9)),
                play(2, play_type="Punt", offense="a"),
            ],
            "games": [game(1, **conference_fields("East", None))] * 2,
            "betting_lines": [line(-1, -3.0), line(-1, -4.0, provider="Q")],
            "predicted_points": [
                {"down": 1, "distance": 10, "yard_line": 30, "predicted_points": 1.0},
                *[{"down": 2, "distance": 5, "yard_line": 35, "predicted_points": 1.25}]
                * 2,
            ],
            "win_probability": [
                *chances(0.5, 0.75) * 2,
                *chances(0.1, 0.2, adjusted="true"),
            ],
            "play_stats": [credit(1, 8, 1), credit(1, 7, 1), credit(2, 9, 5)],
        },
        [
            (
                1,
                1,
                2019,
                "A",
                1,
                0.25,
                "punt",
                "East",
                "W",
                -3.5,
                0.5,
                0.25,
                7,
                None,
                None,
            ),
            (
                2,
                1,
                2019,
                "a",
                None,
                None,
                "punt",
                None,
                None,
                -3.5,
                0.75,
                None,
                None,
                9,
                None,
            ),
        ],
    ),
    # The higher-talent team wins all 30 regular-season games in 2019 by 10, so A is favored by 10.
    "spread_backtest": JobCase(
        {
            "team_recruiting": [
                *TALENT_ROWS,
                {"team": "C", "year": 2020, "points": 1.0},
            ],
            "plays": [],
            "games": [
                *(game(n, "A", "B", 10, 0) for n in range(15)),
                *(game(n, "B", "A", 0, 10) for n in range(15, 30)),
                *(
                    game(n, "A", "B", 10, 0, season_type="postseason")
                    for n in (30, 31, 32)
                ),
                *(
                    game(33, "A", "B", 3, 0, year=2020),
                    game(34, "B", "A", 1, 0, year=2020),
                ),
            ],
            "betting_lines": [
                line(-1, spread, game_id=n)
                for n, spread in {
                    0: 0.0,
                    30: -7.0,
                    31: -7.5,
                    32: -13.0,
                    33: -3.0,
                    34: 0.0,
                }.items()
            ],
        },
        [
            ("talent", 2019, "other", 1, 2, 0, 0, 200, 200),
            ("talent", 2020, "regular", 1, 0, 1, 1, -110, 90),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a dict mapping each selected job name to a future of its output rows.

    Jobs run concurrently because a single small job leaves most cores idle.
    """

    def run_job(name, feed_dir):
        result_df = all_jobs()[name](spark, write_feeds(feed_dir, **CASES[name].feeds))
        return [tuple(row.values()) for row in collect_dicts(result_df)]

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    job_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(results, name):
    def non_float_sort_key(row):
        return [str(value) for value in row if not isinstance(value, float)]

    expected = [
        tuple(pytest.approx(v, abs=1e-12) if isinstance(v, float) else v for v in row)
        for row in sorted(CASES[name].rows, key=non_float_sort_key)
    ]
    assert sorted(results[name].result(), key=non_float_sort_key) == expected
