"""Reference SQL (DuckDB dialect) stating what several jobs return, used to test them.

Each ``<query>.sql`` file reads the raw tables by name. A file may begin with
``-- uses: a, b`` to prefix the common table expressions kept in
``a.cte.sql`` and ``b.cte.sql`` (for example the game and bet loads).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The complete reference SQL of query ``name``."""
    body = (_HERE / f"{name}.sql").read_text()
    first = body.splitlines()[0] if body else ""
    if not first.startswith("-- uses:"):
        return body
    parts = [p.strip() for p in first[len("-- uses:"):].split(",") if p.strip()]
    ctes = ",\n".join((_HERE / f"{p}.cte.sql").read_text().strip() for p in parts)
    return f"WITH {ctes}\n" + "\n".join(body.splitlines()[1:])


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.name.endswith(".cte.sql"))
