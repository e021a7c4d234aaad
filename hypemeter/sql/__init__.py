"""Reference SQL (DuckDB dialect) stating what the main queries return.

``attention_views.sql`` re-derives posts, tokens, term counts, the
dictionary, charts and scores from the raw tables with plain SQL; each
``<query>.sql`` file is a final SELECT over those views.  The test suite runs
them in DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

VIEWS_FILE = "attention_views.sql"


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(name).read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    names = []
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql") and entry.name != VIEWS_FILE:
            names.append(entry.name[: -len(".sql")])
    return sorted(names)


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``: shared views plus its SELECT."""
    return _read(VIEWS_FILE).rstrip() + "\n" + _read(f"{name}.sql")
