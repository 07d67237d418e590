"""Ready-to-run jobs, one package per domain.

A job is a public function of ``(spark, data_dir)`` that returns a DataFrame. Its keyword arguments
are the job parameters. Jobs that write tables take an ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``.

Where a result can be expressed in SQL, the job's package contains ``<job>.sql``. This is an
equivalent reference query for DuckDB, and the tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    packages = pkgutil.iter_modules(__path__, f"{__name__}.")
    return discover_jobs(
        *(importlib.import_module(package.name) for package in packages)
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def load_job_sql(name: str) -> str | None:
    """Load a job's DuckDB query over views named after the feeds, or ``None`` if it has none.

    Each ``${other}`` placeholder is expanded to the contents of ``other.sql`` as a subquery.
    """
    sql_files = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}

    def render_sql(stem: str) -> str:
        template = sql_files[stem].read_text(encoding="utf-8").strip()
        return re.sub(
            r"\$\{(\w+)\}", lambda match: f"(\n{render_sql(match[1])}\n)", template
        )

    return render_sql(name) if name in sql_files else None
