"""Fuzzed feeds that cover edge cases while respecting each feed's key constraints.

Values come from small ranges, so ties, duplicates and collisions are frequent. Non-key values may
be null or NaN. The data is skewed: one game, team and player account for about a third of the rows.
IDs and timestamps have large gaps.
"""

import random

from hashmark.functions.football import SNAP_TYPES
from tests.builders import NAN, at, to_json

TEAMS = ["Unaffiliated"] * 4 + [
    "Fallehurst A&M",
    "O'Dale",
    "Émerly",
    "ÉMERLY",
    "B ",
    "B",
    "",
    "😀",
]
CONFERENCES = ["Horbocrest Conference", "Other", None]
NAMES = [
    "Jo Ann",
    "JOANN",
    "Jo-Anné",
    "Joanné",
    "Jon Annet",
    "Zed Løw",
    "Zed Lw",
    "..",
    "Al",
]
TEXTS = [
    "Al run for 3 yds",
    "Brunson pass complete to D'Arcy Jr. for 12 yds, touchdown",
    "Ed pass incomplete\nreview: Al run for a loss of 2 yds",
    "Ed sacked by Núñez for a loss of 7 yds",
    "Ed pass intercepted by Bo",
    "Al rush for no gain for 1234 yds",
    "1 Yd RUN",
    'said "run"\\',
    "",
]
STAT_NAMES = [
    "pass_comp_att",
    "pass_att",
    "rush_yds",
    "pass_yds",
    "rec_yds",
    "rush_avg",
]
STAT_VALUES = [
    "1",
    "2",
    " 3 ",
    "-1",
    "0",
    "--",
    "",
    "2/3",
    "1/",
    "4.5",
    "1\n",
    "1234567890",
]
MALFORMED_NUMBERS = [
    "",
    "n/a",
    "NaN",
    " 7 ",
    "1.0",
    "07",
    "+1",
    2**40,
    1.5,
    True,
    [1],
    {"a": 1},
]
FAILED_BODIES = [
    None,
    "",
    " \n",
    "[]",
    "<html>",
    '{"error":"busy"}',
    '[{"play_id":1}',
    "7",
]


def generate_fuzzed_feeds(seed):
    """Return fuzzed rows for all twelve feeds, keyed by feed name."""
    return _FeedFuzzer(seed).feeds()


class _FeedFuzzer(random.Random):
    def feeds(self):
        return {
            "plays": self.rows(self.play, 2500, "play_id", "fetched_at"),
            "games": self.rows(self.game, 260, "id", "fetched_at"),
            "betting_lines": self.rows(
                self.line, 700, "game_id", "provider", "fetched_at"
            ),
            "box_scores": [
                {"game_id": n, **self.box_score()} for n in range(0, 120, 3)
            ],
            "player_game_logs": self.rows(self.game_log, 900),
            "play_stats": self.rows(self.credit, 1500),
            "win_probability": self.rows(
                self.chance, 1500, "game_id", "play_number", "spread_adjusted"
            ),
            "predicted_points": self.rows(
                self.cell, 6000, "down", "distance", "yard_line"
            ),
            "team_recruiting": self.rows(self.team_class, 45),
            "player_recruiting": self.rows(self.recruit, 300, "recruit_id"),
            "player_usage": self.rows(self.usage, 500),
            "responses": [self.response(response_id) for response_id in range(240)],
        }

    def rows(self, make_row, count, *key):
        """Generate shuffled rows with duplicates. Rows that share a key are identical."""
        rows = [make_row() for _ in range(count)]
        if key:
            rows = list(
                {tuple(row[name] for name in key): row for row in rows}.values()
            )
        rows += self.choices(rows, k=count // 10)
        self.shuffle(rows)
        return rows

    def one(self, values, null_rate=0.03):
        return None if self.random() < null_rate else self.choice(values)

    def double(self, low, high, step=0.25):
        return self.one(
            [NAN, *(low + n * step for n in range(int((high - low) / step) + 1))]
        )

    def some(self, make_item):
        return self.one(
            [[self.one([make_item()], 0.1) for _ in range(self.randrange(4))]], 0.1
        )

    def hot(self, count):
        return 0 if self.random() < 1 / 3 else self.randrange(count)

    def jumpy(self, count):
        number = self.randrange(count)
        return number + number // 7 * 50_000

    def moment(self):
        return at(
            self.choice([-30, -2.5, -1, 0, 0.2, 0.4, 3, 9000])
            + self.randrange(4) / 3.6e9
        )

    def week(self):
        return {
            "year": self.choice([2016, 2018, 2019, 2019, 2020]),
            "season_type": self.choice(["regular"] * 4 + ["postseason", "Regular"]),
            "week": self.choice([0, 1, 1, 14, 15]),
        }

    def play_keys(self):
        play_id = self.jumpy(1800)
        return {"play_id": play_id, "game_id": play_id % 90 if play_id % 3 else 0}

    def play(self):
        return {
            **self.play_keys(),
            **self.week(),
            "drive_number": self.one(range(1, 4)),
            "play_number": self.one([-1, 0, *[self.jumpy(30)] * 8]),
            **{
                side: self.one(TEAMS) for side in ("offense", "defense", "home", "away")
            },
            "offense_score": self.one([0, 0, 20, 21, 26, 27, 36, 37]),
            "defense_score": self.one([0, 0, 21]),
            "period": self.one([0, 1, 1, 1, 2, 2, 3, 4, 5]),
            "clock": self.one(
                [{"minutes": self.one([0, 14], 0.3), "seconds": self.one([5], 0.3)}]
            ),
            "yard_line": self.one([-4, 0, 1, 20, 49, 50, 79, 80, 95, 99, 100, 104]),
            "down": self.one([-1, 0, 1, 1, 2, 2, 3, 4, 4, 5]),
            "distance": self.one([-2, 0, 1, 3, 4, 5, 7, 8, 10, 10, 12]),
            "yards_gained": self.one([-7, 0, 3, 5, 7, 10, 12]),
            "play_type": self.one([*SNAP_TYPES, *["Rush"] * 12, "rush", "End of Game"]),
            "play_text": self.one(TEXTS),
            "ppa": self.double(-2, 3),
            "wallclock": self.one([at(self.randrange(40) / 12)]),
            "fetched_at": self.moment(),
        }

    def game(self):
        return {
            "id": self.choice([self.randrange(100), self.jumpy(100)]),
            **self.week(),
            "start_time": self.one([at(0), at(1), at(10)]),
            "neutral_site": self.one([True, False]),
            **{side: self.one(TEAMS) for side in ("home", "away")},
            **{
                f"{side}_conference": self.one(CONFERENCES) for side in ("home", "away")
            },
            **{
                f"{side}_points": self.one([0, 20, 21, 26]) for side in ("home", "away")
            },
            "home_win_prob": self.double(0, 1),
            "excitement_index": self.double(0, 3),
            "fetched_at": self.moment(),
        }

    def line(self):
        return {
            "game_id": self.hot(70),
            **self.week(),
            "provider": self.choice(["consensus", "Consensus", "T & V", ""]),
            "spread": self.double(-1, 1, 0.5),
            "over_under": self.double(41, 42, 1.0),
            "fetched_at": self.moment(),
        }

    def box_score(self):
        def make_period_stats():
            return self.one(
                [{"total": self.double(0, 2), "first_half": self.double(0, 2)}], 0.1
            )

        def make_section(*metrics, nested=(), **dimensions):
            return self.some(
                lambda: {
                    name: self.one(values, 0.1) for name, values in dimensions.items()
                }
                | {name: self.double(0, 2) for name in metrics}
                | {name: make_period_stats() for name in nested}
            )

        teams = {
            "explosive": make_section(team=TEAMS, nested=["overall"]),
            "ppa": make_section(team=TEAMS, nested=["overall", "passing", "rushing"]),
            **{f"s{n}": make_section(f"m{n}", "shared", team=TEAMS) for n in (1, 2)},
            **{f"s{n}": make_section(f"m{n}", team=TEAMS) for n in (4, 5, 6)},
        }
        players = {
            "ppa": make_section("ppa", player=NAMES[:2], team=TEAMS),
            "s7": make_section("m7", player=NAMES[:3], team=TEAMS),
        }
        return {"teams": self.one([teams], 0.1), "players": self.one([players], 0.1)}

    def game_log(self):
        def make_stat():
            return {"name": self.one(STAT_NAMES), "value": self.one(STAT_VALUES)}

        player = {"player_id": self.one([self.hot(60)]), "player": self.one(NAMES, 0.3)}
        game = {"game_id": self.hot(110), **self.week(), "team": self.one(TEAMS, 0.3)}
        return {**game, **player, "stats": self.some(make_stat)}

    def credit(self):
        player = {"team": self.one(TEAMS), "player_id": self.one([self.hot(20)])}
        stat = {"stat_type_id": self.one(range(9)), "stat": self.one(range(-1, 4), 0.1)}
        return {**self.play_keys(), **self.week(), **player, **stat}

    def chance(self):
        keys = self.play_keys()
        return {
            "game_id": keys["game_id"],
            "spread_adjusted": self.choice(["false", "false", "true", "TRUE"]),
            "play_number": self.jumpy(400) - 3,
            "play_id": self.one([keys["play_id"]]),
            "win_prob": self.double(-0.125, 1.125, 0.125),
        }

    def cell(self):
        situation = {"down": self.randrange(7), "yard_line": self.randrange(-2, 102)}
        distance = self.choice([*range(11), 10, 10, 99, 100])
        return {
            **situation,
            "distance": distance,
            "predicted_points": self.double(-3, 6),
        }

    def team_class(self):
        year = self.choice([2012, 2015, 2016, 2018, 2019, 2020])
        ranking = {"rank": self.one(range(3)), "points": self.double(100, 104, 1.0)}
        return {"team": self.one(TEAMS), "year": year, **ranking}

    def recruit(self):
        return {
            "recruit_id": self.randrange(400),
            "year": self.choice([2014, 2015, 2019, 2019, 2020]),
            "classification": self.choice(["HighSchool", "HighSchool", "JUCO", "juco"]),
            "name": self.one(NAMES),
            "position": self.one(["WR", "wr", "unknown"], 0.1),
            "state": self.one(["QA", "qa"]),
            "team": self.one(TEAMS),
            "rating": self.one([NAN, 0.79, 0.8, 0.9]),
            "player_id": self.one([self.hot(70)], 0.5),
        }

    def usage(self):
        downs = self.one(
            [{name: self.double(0, 1) for name in ("standard", "passing")}], 0.1
        )
        shares = {name: self.double(0, 1) for name in ("overall", "pass", "rush")}
        return {
            "player_id": self.hot(60),
            "year": self.week()["year"],
            "exclude_garbage_time": self.choice(["false", "false", "true", "False"]),
            "name": self.one(NAMES),
            "team": self.one(TEAMS),
            "conference": self.one(CONFERENCES),
            "position": self.one(["WR", "QB"]),
            "usage": self.one([{**shares, "downs": downs}], 0.1),
        }

    def response(self, response_id):
        factories = {
            "plays": self.play,
            "games": self.game,
            "betting_lines": self.line,
            "play_stats": self.credit,
            "predicted_points": self.cell,
            "Plays": self.play,
        }
        dataset = self.choice([*factories, "plays", "plays", "box_scores"])
        if dataset == "box_scores":
            payload = self.box_score()
        else:
            malformed = [
                None,
                {},
                3,
                {"error": "busy"},
                '{"play_id": 1}',
                [{"play_id": 1}],
            ]
            payload = [factories[dataset]() for _ in range(12)] + self.sample(
                malformed, 1
            )
            self.shuffle(payload)
        options = {"indent": self.one([1], 0.5), "ensure_ascii": self.random() < 0.5}
        body = to_json(self.spoil(payload), **options)
        return {
            "response_id": response_id,
            "dataset": dataset,
            **{name: self.one([value]) for name, value in self.week().items()},
            "game_id": self.one(range(12), 0.1),
            "down": self.one(range(6)),
            "distance": self.one([0, 1, 99, 100]),
            "fetched_at": self.moment(),
            "body": self.choice(FAILED_BODIES) if self.random() < 0.15 else body,
        }

    def spoil(self, value):
        """Randomly stringify or corrupt numbers, and drop and reorder object fields."""
        if isinstance(value, list):
            return [self.spoil(item) for item in value]
        if isinstance(value, dict):
            names = [
                name
                for name in self.sample(list(value), len(value))
                if self.random() > 0.01
            ]
            return {name: self.spoil(value[name]) for name in names}
        if value is NAN:
            return "NaN"
        if isinstance(value, (int, float)) and self.random() < 0.3:
            return (
                self.choice(MALFORMED_NUMBERS)
                if self.random() < 0.1
                else to_json(value)
            )
        return value
