"""Independent DuckDB statements for queries whose result SQL can state.

``sql/<query>.sql`` computes what the query of that name returns, over
views named after the input tables.  Shared building blocks live in
``sql/_views.sql``; a statement gets the ones it names (and what those
need) as a WITH clause.  The tests run both engines and compare.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _views() -> list[tuple[str, str]]:
    text = (SQL_DIR / "_views.sql").read_text()
    parts = re.split(r"^-- view: (\w+)\s*$", text, flags=re.M)
    return [(parts[i], parts[i + 1].strip()) for i in range(1, len(parts), 2)]


def _uses(body: str, name: str) -> bool:
    return re.search(rf"\b{name}\b", body) is not None


def expand(statement: str) -> str:
    """Prefix ``statement`` with the shared views it needs, in dependency order."""
    views = _views()
    needed: set[str] = set()
    frontier = [statement]
    while frontier:
        body = frontier.pop()
        for name, view in views:
            if name not in needed and _uses(body, name):
                needed.add(name)
                frontier.append(view)
    chosen = [f"{name} AS (\n{view}\n)" for name, view in views if name in needed]
    return ("WITH " + ",\n".join(chosen) + "\n" + statement) if chosen else statement


def oracle_queries() -> dict[str, str]:
    return {p.stem: expand(p.read_text()) for p in sorted(SQL_DIR.glob("[!_]*.sql"))}
