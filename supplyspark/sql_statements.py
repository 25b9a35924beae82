"""Independent DuckDB statements of what each query returns, used to test the Spark queries.

`plans/sql/model.sql` states the silver tables, dimensions and movements as common table
expressions over the six landed tables (registered as views under their
names); each `plans/sql/<query>.sql` selects that query's result from it.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files("supplyspark.plans").joinpath("sql", name).read_text(encoding="utf-8")


def statement(name: str) -> str:
    """Full DuckDB statement for one query."""
    model = _text("model.sql").split("\n", 2)[2].rstrip()
    own = _text(f"{name}.sql").strip()
    if own.upper().startswith("WITH "):
        return f"WITH {model},\n{own[5:]}"
    return f"WITH {model}\n{own}"


def statement_names() -> list[str]:
    folder = resources.files("supplyspark.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name != "model.sql")


def all_statements() -> dict[str, str]:
    return {name: statement(name) for name in statement_names()}
