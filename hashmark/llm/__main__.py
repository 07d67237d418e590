"""Command-line entry point for the corpus jobs: ``python -m hashmark.llm``."""

from __future__ import annotations

from collections.abc import Sequence

from hashmark.cli import run_command
from hashmark.llm import jobs
from hashmark.plans import discover_jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI with ``argv``, which defaults to the process arguments."""
    run_command("hashmark.llm", "Prepare training corpora.", discover_jobs(jobs), argv)


if __name__ == "__main__":
    main()
