"""Expected-result SQL for the batch jobs, in DuckDB's dialect, over views named like the tables.

Each job with a result that plain SQL can state has a file ``sql/<job>.sql``
beside the job code. Shared subqueries live in ``sql/_<name>.sql`` and are
spliced in where a job file writes ``{{name}}``. Tests run each file with
DuckDB over the same Parquet tables and compare it with the Spark job.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _expand(text: str, depth: int = 0) -> str:
    if depth > 5:
        raise ValueError("shared subqueries nest too deeply")

    def sub(m: re.Match) -> str:
        inner = (SQL_DIR / f"_{m.group(1)}.sql").read_text().strip().rstrip(";")
        return "(" + _expand(inner, depth + 1) + ")"

    return _INCLUDE.sub(sub, text)


def oracle(name: str) -> str:
    """The expected-result SQL of job ``name``, with shared subqueries spliced in."""
    return _expand((SQL_DIR / f"{name}.sql").read_text()).strip().rstrip(";")


def oracle_queries() -> dict[str, str]:
    """Expected-result SQL of every job that has one, by job name."""
    return {p.stem: oracle(p.stem) for p in sorted(SQL_DIR.glob("[!_]*.sql"))}
