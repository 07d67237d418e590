"""Test each analysis against a small hand-computed example. All names and text are synthetic."""

from hashmark.analytics import (
    audits,
    betting,
    box_scores,
    expected_points,
    games,
    matchups,
    players,
    plays,
    recruiting,
    win_probability,
)
from tests.builders import NAN, WEEK, at, feed, game, line, play
from tests.compare import collect_dicts


def rows(df, *columns):
    """Collect the given columns as tuples, sorted by those columns in order."""
    return [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns).orderBy(*columns))
    ]


def test_team_sections_align_by_position_and_keep_first_duplicate_column(spark):
    teams = {
        "s1": [{"team": "A", "shared": None}],
        "s2": [{"team": "B", "m2": 2.0, "shared": 9.0}, {"team": "A", "m2": NAN}],
        "ppa": [None, {"overall": {"total": 0.4, "first_half": 0.1}}],
    }
    documents = feed(
        spark, "box_scores", [{"game_id": 1, "teams": teams}, {"game_id": 2}]
    )
    result = box_scores.flatten_team_sections(documents, period="first_half")
    assert rows(result, "position", "team", "shared", "m2", "overall_ppa") == [
        (0, "A", None, 2.0, None),
        (1, None, None, None, 0.1),
    ]


def test_player_sections_match_by_name_within_a_game_only(spark):
    first_game = {
        "ppa": [{"player": "Al", "team": "A", "ppa": 1.0}],
        "s7": [{"player": "Al", "m7": 0.5}],
    }
    second_game = {"s7": [{"player": "Al", "team": "B", "m7": 0.25}]}
    documents = [
        {"game_id": 1, "players": first_game},
        {"game_id": 2, "players": second_game},
    ]
    result = box_scores.flatten_player_sections(feed(spark, "box_scores", documents))
    assert rows(result, *result.columns) == [
        (1, "Al", "A", 1.0, 0.5),
        (2, "Al", None, None, 0.25),
    ]


def test_extract_participants_parses_full_play_text(spark):
    texts = [
        "D'Arcy Jr. pass complete to Núñez, who run for 9 yds",
        "Ed sacked by Bo for a loss of 7 yds",
        "Ed pass incomplete" + "\nreview note" * 2000 + " for no gain",
        "Al run for 1000 yds",
        "AL RUN FOR 5 YDS",
    ]
    plays_df = feed(
        spark, "plays", [play(n, play_text=text) for n, text in enumerate(texts)]
    )
    result = plays.extract_participants(plays_df)
    assert rows(result, "play_id", "action", "actor", "other_player", "text_yards") == [
        (0, "complete", "D'Arcy Jr.", "Núñez", 9),
        (1, "sacked", "Ed", "Bo", -7),
        (2, "incomplete", "Ed", None, 0),
        (3, "run", "Al", None, None),
    ]


def test_invalid_latest_play_does_not_fall_back_to_older_version(spark):
    invalid_latest = play(1, ppa=None, fetched_at=at(9))
    versions = feed(spark, "plays", [play(1), invalid_latest, play(2), play(2)])
    assert rows(plays.get_latest_prepared_plays(versions, "ppa"), "play_id", "ppa") == [
        (2, 0.5)
    ]


def test_points_after_play_reflect_field_position_and_possession(spark):
    predictions = [
        (1, 10, 30, 1.0),
        (2, 5, 35, 1.25),
        (1, 6, 94, 6.0),
        (1, 10, 65, 3.0),
    ] * 2
    columns = ("down", "distance", "yard_line", "predicted_points")
    lookup_df = feed(
        spark, "predicted_points", [dict(zip(columns, row)) for row in predictions]
    )
    play_rows = [
        play(1),
        play(2, yards_gained=64),
        play(3, down=4),
        play(4, play_type="Safety"),
    ]
    result = expected_points.points_added(
        plays.prepare(feed(spark, "plays", play_rows)), lookup_df
    )
    assert rows(result, "play_id", "points_before", "points_after", "points_added") == [
        (1, 1.0, 1.25, 0.25),
        (2, 1.0, 6.0, 5.0),
        (3, None, -3.0, None),
        (4, 1.0, -2.0, -3.0),
    ]


def test_game_is_flagged_as_mirrored_when_yard_lines_move_opposite_to_gains(spark):
    yard_lines_by_game = {1: [30, 35, 40], 2: [70, 65, 60]}
    play_rows = [
        play(game_id * 10 + n, game_id=game_id, yard_line=yard_line)
        for game_id, yard_lines in yard_lines_by_game.items()
        for n, yard_line in enumerate(yard_lines)
    ]
    result = audits.audit_field_direction(feed(spark, "plays", play_rows))
    assert rows(result, *result.columns) == [(1, 2, 2, 0, False), (2, 2, 0, 2, True)]


def test_win_streak_spans_seasons_skips_unfinished_games_and_ends_on_tie(spark):
    game_rows = [
        game(9, year=2018, week=14),
        game(8, year=2018, season_type="postseason"),
        game(7, home_points=None),
        game(6, week=2),
        game(5, "C", "A", 3, 3, week=3),
        game(4, week=4),
    ]
    result = games.find_win_streaks(feed(spark, "games", game_rows))
    assert rows(result, *result.columns) == [("A", 9, 6, 2018, 2019, 3, "C")]


def test_pregame_features_use_only_prior_weeks(spark):
    games_df = feed(
        spark, "games", [game(1), game(2, week=2), game(3, away="C", week=2)]
    )
    plays_df = plays.prepare(
        feed(spark, "plays", [play(1), play(2, game_id=2, yards_gained=0)])
    )
    recruiting_df = feed(spark, "team_recruiting", [])
    lines_df = feed(spark, "betting_lines", [])
    result = matchups.build_pregame_features(
        games_df, plays_df, recruiting_df, lines_df
    )
    assert rows(
        result, "game_id", "home_games", "home_form", "home_success", "away_form"
    ) == [
        (1, 0, None, None, None),
        (2, 1, 7.0, 1.0, -7.0),
        (3, 1, 7.0, 1.0, None),
    ]


def test_line_reverting_to_previous_value_starts_new_validity_period(spark):
    quotes = [line(0, 3.0), line(0, 3.0), line(0.5, 3.0), line(30, None), line(31, 3.0)]
    result = betting.build_line_history(feed(spark, "betting_lines", quotes))
    assert rows(result, "valid_from", "valid_to", "spread", "snapshots") == [
        (at(0), at(30), 3.0, 2),
        (at(30), at(31), None, 1),
        (at(31), None, 3.0, 1),
    ]


def test_closing_line_is_last_quote_strictly_before_kickoff(spark):
    quotes = [
        line(-9, -3.0),
        line(-2, -7.0),
        line(-1, None, over_under=44.0),
        line(0, -20.0),
    ]
    lines_df = feed(spark, "betting_lines", quotes)
    games_df = feed(spark, "games", [game(1)])
    result = betting.get_opening_and_closing_lines(lines_df, games_df)
    assert rows(result, *result.columns) == [(1, "P", -3.0, -7.0, -4.0, 44.0, 3)]
    records = betting.compute_records_against_spread(lines_df, games_df)
    assert rows(records, "team", "pushes", "unders") == [("A", 1, 1), ("B", 1, 1)]


def test_even_win_probability_does_not_count_as_favourite_change(spark):
    points = [
        {
            "game_id": 1,
            "spread_adjusted": "false",
            "play_number": n * 20_000,
            "win_prob": win_prob,
        }
        for n, win_prob in enumerate([0.75, 0.5, 0.75, NAN, 0.5, 0.25, 1.0])
    ]
    win_prob_df = feed(spark, "win_probability", points)
    games_df = feed(spark, "games", [game(1)])
    result = win_probability.summarize_swings(win_prob_df, games_df)
    assert rows(result, *result.columns) == [(1, "false", 6, 1.75, 0.75, 2, "A", 0.25)]


def test_unparseable_game_log_values_are_skipped_not_counted_as_zero(spark):
    def make_game_log(game_id, **stats):
        entries = [{"name": name, "value": value} for name, value in stats.items()]
        return {"game_id": game_id, **WEEK, "player_id": 7, "stats": entries}

    logs = [
        make_game_log(1, rush_yds=" -4 ", rush_avg="2"),
        make_game_log(2, rush_yds="--", pass_comp_att="18/27"),
    ]
    result = players.aggregate_season_totals(
        feed(spark, "player_game_logs", [*logs, *logs])
    )
    assert rows(result, "stat", "total", "game_count") == [
        ("pass_att", 27, 1),
        ("pass_comp", 18, 1),
        ("rush_yds", -4, 1),
    ]


def test_roster_talent_skips_missing_classes_without_extending_window(spark):
    class_points = [
        (2015, 300.0),
        (2017, 90.0),
        (2017, 100.0),
        (2019, 200.0),
        (2020, NAN),
    ]
    classes = [
        {"team": "A", "year": year, "points": points} for year, points in class_points
    ]
    result = recruiting.compute_roster_talent(feed(spark, "team_recruiting", classes))
    assert rows(result, "year", "talent") == [(2015, 300), (2017, 200), (2019, 150)]


def test_recruit_is_linked_to_closest_name_on_same_team(spark):
    recruit = {"recruit_id": 1, "year": 2015, "team": "A", "name": " JOSÉ O'Neil"}
    roster = [
        (1, 2019, "A", "Jose Oneill"),
        (2, 2016, "A", "José O’Neil"),
        (3, 2020, "A", "Jose Oneil"),
        (4, 2016, "B", "Jose Oneil"),
    ]
    usage = [
        dict(zip(("player_id", "year", "team", "name"), player)) for player in roster
    ]
    recruits = feed(spark, "player_recruiting", [recruit] * 2)
    result = recruiting.link_to_players(recruits, feed(spark, "player_usage", usage))
    assert rows(result, *result.columns) == [(1, 2, 0, 2)]
