"""Independent DuckDB SQL statements of what the named queries return.

Each `sql/<name>.sql` file holds the final SELECT of one query. It may refer to
the common table expressions defined in `sql/clean_rows.sql` (clean detection
rows) and `sql/star_rows.sql` (staging, dimensions and fact rows); `statement`
prepends the ones it needs. The statements read the landed tables as views named
after them and serve as test oracles for the Spark implementations.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
_PRELUDES = ("clean_rows", "star_rows")
_STAR_NAMES = ("stg", "dim_", "fact_rows", "loading")


@cache
def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def available() -> list[str]:
    """Names of the queries that have a SQL statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in _PRELUDES)


def statement(name: str) -> str:
    """The complete DuckDB statement of one query."""
    body = _strip_comments(_read(name)).strip().rstrip(";")
    ctes = [_strip_comments(_read("clean_rows")).strip().rstrip(",")]
    if any(token in body for token in _STAR_NAMES):
        ctes.append(_strip_comments(_read("star_rows")).strip().rstrip(","))
    if body.upper().startswith("WITH "):
        body = body[5:]
        return "WITH " + ",\n".join(ctes) + ",\n" + body
    return "WITH " + ",\n".join(ctes) + "\n" + body
