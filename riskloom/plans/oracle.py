"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each statement reads the tables as views under their own names. Shared
building blocks are spliced in with `{name}` placeholders, so every
statement is self-contained once expanded.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_PLACEHOLDER = re.compile(r"\{([a-z_][a-z_0-9]*)\}")


@lru_cache(maxsize=None)
def raw_sql(name: str) -> str:
    """The text of one statement file."""
    return (SQL_DIR / f"{name}.sql").read_text()


def expand(name: str) -> str:
    """The statement `name` with every `{block}` replaced by its own SQL."""
    text = raw_sql(name)
    return _PLACEHOLDER.sub(lambda m: "(" + expand(m.group(1)) + ")", text).strip().rstrip(";")


def statement_names() -> list:
    """Names of all statement files."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
