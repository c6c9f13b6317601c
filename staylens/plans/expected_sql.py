"""DuckDB SQL that states what each report returns, for checking the Spark jobs.

Each ``sql/<job>.sql`` file is an independent, single-machine statement of a
job's result over views named ``stays``, ``hotel_weather`` and ``hotels``.
Tests run it with DuckDB on small tables and compare it with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def expected_sql_names() -> list[str]:
    """Names of the jobs that have expected SQL."""
    folder = resources.files("staylens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def expected_sql(name: str) -> str:
    """The expected SQL of job ``name``."""
    return resources.files("staylens.plans").joinpath("sql", f"{name}.sql").read_text()
