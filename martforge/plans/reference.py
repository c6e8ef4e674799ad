"""Reference SQL for DuckDB that states what each job returns.

Each query lives in ``sql/<name>.sql`` over the landing tables registered as
views under their names. A first line ``-- needs: a, b`` pulls in other
files (layers such as ``silver_orders``) as CTEs, in the order given. The
run time is substituted for ``{as_of}`` (``yyyy-MM-dd HH:mm:ss``),
``{as_of_iso}``, ``{as_of_date}`` and ``{as_of_year}``.
"""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Files that only serve as building blocks for other queries.
LAYER_ONLY = {"order_lines_clean", "run_rates", "stream_decoded", "stream_kept", "stream_all_decoded"}


def _body(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _needs(text: str) -> list[str]:
    for line in text.splitlines():
        stripped = line.strip()
        if stripped.startswith("-- needs:"):
            return [n.strip() for n in stripped.removeprefix("-- needs:").split(",") if n.strip()]
    return []


def _substitute(text: str, as_of: datetime) -> str:
    return (text.replace("{as_of}", as_of.strftime("%Y-%m-%d %H:%M:%S"))
                .replace("{as_of_iso}", as_of.isoformat())
                .replace("{as_of_date}", as_of.date().isoformat())
                .replace("{as_of_year}", str(as_of.year)))


def reference_sql(name: str, as_of: datetime) -> str:
    """The complete DuckDB query for ``name`` at run time ``as_of``."""
    return compose(_body(name), as_of)


def compose(main: str, as_of: datetime) -> str:
    """A complete DuckDB query from SQL text whose ``-- needs:`` line names files here."""
    ctes = [f"{dep} AS (\n{_body(dep)}\n)" for dep in _needs(main)]
    query = f"SELECT * FROM (\n{main}\n)"
    if ctes:
        query = "WITH " + ",\n".join(ctes) + "\n" + query
    return _substitute(query, as_of)


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in LAYER_ONLY)
