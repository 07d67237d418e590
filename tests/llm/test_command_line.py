"""Tests for the corpus jobs CLI."""

import re

from hashmark.llm.__main__ import main
from hashmark.llm.inputs import read_table


def test_lists_one_job_per_operator(capsys):
    main(["list"])
    job_names = re.findall(r"^  (\w+)\(", capsys.readouterr().out, re.MULTILINE)
    assert len(job_names) == 10 and "shard_manifest" in job_names


def test_saves_job_output(spark, small_data, tmp_path):
    output_path = str(tmp_path / "out")
    main(["run", "formatted_conversations", small_data, "--save", output_path])
    conversations = (
        read_table(spark, small_data, "conversations").select("conv_id").distinct()
    )
    assert spark.read.parquet(output_path).count() == conversations.count()
