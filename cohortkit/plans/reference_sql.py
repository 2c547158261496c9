"""Reference SQL: the same results as the jobs, stated in plain SQL.

Each query with a SQL statement of its result has a ``sql/<query>.sql``
file beside this module, written for DuckDB over the stored tables
registered as views under their own names.  Shared steps (the cleaned and
enriched case rows) live in ``sql/_<step>.sql`` and are spliced in where a
file says ``{{<step>}}``.  Tests run these statements and compare their rows
with the jobs' output.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _fragment(name: str) -> str:
    text = (SQL_DIR / f"_{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    return body.strip()


def reference_sql(query: str) -> str:
    """The complete SQL text for one query (fragments spliced in)."""
    text = (SQL_DIR / f"{query}.sql").read_text()
    return _INCLUDE.sub(lambda m: _fragment(m.group(1)), text)


def reference_sql_catalog() -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
    return {n: reference_sql(n) for n in names}
