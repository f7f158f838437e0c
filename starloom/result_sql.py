"""SQL statements of what the queries return, for checking them with another engine.

Each ``<query>.sql`` file beside the builders states one query's result over
the raw tables registered as views under their table names (``sales_raw``,
``sales_raw_delta``). They are written for DuckDB and pick members and
number keys by the same rules as the Spark builders.
"""

from __future__ import annotations

from importlib import resources


def result_sql() -> dict[str, str]:
    """Query name -> SQL text, for every bundled ``.sql`` file."""
    out = {}
    for package in ("starloom.plans",):
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
