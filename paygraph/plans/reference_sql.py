"""Reference SQL: the result of a query stated in plain SQL over the input tables.

Each ``sql/<name>.sql`` file states what one query returns, in DuckDB's
dialect, over views named after the tables (``payment_archive``,
``label_keywords``, ...).  Shared steps live in ``sql/_<step>.sql`` as
fragments of a ``WITH`` list; a query file names the fragments it needs on a
first line ``-- with: _payments _labels``.  The tests run the Spark query and
this SQL over the same small tables and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    """Every query that has reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    """The full SQL statement for query ``name``, shared steps included."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    first = body.splitlines()[0] if body else ""
    parts: list[str] = []
    if first.startswith("-- with:"):
        parts = first.removeprefix("-- with:").split()
    select = _strip_comments(body).strip()
    if not parts:
        return select
    ctes = ",\n".join(_strip_comments((SQL_DIR / f"{p}.sql").read_text()).strip() for p in parts)
    return f"WITH RECURSIVE\n{ctes}\n{select}"
