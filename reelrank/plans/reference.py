"""Reference SQL of the queries, for checking them against an independent engine.

Each ``sql/<query>.sql`` file states the query's result in plain SQL (DuckDB
dialect) over views named ``ratings``, ``movies``, ``tags`` and
``rating_feed``, written the literal way (explode first, then aggregate), so
that a comparison also checks the rewrites the Spark plans use.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    folder = resources.files("reelrank.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files("reelrank.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
