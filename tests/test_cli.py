"""Tests for the command-line interface."""

import pytest

from hashmark.cli import main
from hashmark.plans import all_jobs
from tests.builders import game, write_feeds


def test_list_shows_every_job_with_description(capsys):
    main(["list"])
    listing = capsys.readouterr().out
    for name, job in all_jobs().items():
        assert f"  {name}(" in listing and job.__doc__.splitlines()[0] in listing


def test_runs_job_with_typed_parameters(spark, tmp_path):
    games = [game(1, "A&M", week=3), game(2, "A&M", week=4), game(3, week=3)]
    data_dir = write_feeds(tmp_path / "in", games=games)
    output_dir = str(tmp_path / "out")
    main(
        [
            "run",
            "season_games",
            data_dir,
            "team=A&M",
            "week_start=3",
            "week_end=null",
            "--save",
            output_dir,
        ]
    )
    assert [row.id for row in spark.read.parquet(output_dir).collect()] == [1]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["nonsense", "data"], "no job named nonsense"),
        (
            ["season_games", "data", "colour=red"],
            "unexpected keyword argument 'colour'",
        ),
        (["season_games", "data", "2019"], "expected name=value"),
    ],
)
def test_reports_invalid_arguments_before_spark_starts(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(["run", *arguments])
    assert complaint in capsys.readouterr().err
