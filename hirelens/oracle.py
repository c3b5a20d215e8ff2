"""Independent SQL statements of what report jobs return, for checks against DuckDB.

Each ``hirelens/plans/sql/<job>.sql`` holds the common table expressions and final
``SELECT`` of one job; they are prefixed with the shared clean-and-load
expressions of ``warehouse_base.sql``. The statements read the input tables under
their own names (``raw_postings``, ``fx_rates``, ...).
"""

from __future__ import annotations

from importlib import resources

_BASE = "warehouse_base"


def _read(name: str) -> str:
    return resources.files("hirelens.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def statement(name: str) -> str:
    """The full SQL statement for job ``name``."""
    return "WITH " + _strip_comments(_read(_BASE)).strip() + ",\n" + _strip_comments(_read(name)).strip()


def names() -> list[str]:
    folder = resources.files("hirelens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name[:-4] != _BASE)


ORACLE_SQL: dict[str, str] = {name: statement(name) for name in names()}
