"""Reference SQL of the queries, for checking the Spark jobs against an independent engine.

Each query's SQL lives in a ``<query>.sql`` file beside the module that builds
it and may name other queries as if they were tables. ``reference_sql``
inlines those upstream queries as common table expressions, so the result
runs over the raw tables alone.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_PACKAGE = Path(__file__).parent
_FOLDERS = ("sources", "functions", "operators")


@lru_cache(maxsize=1)
def sql_files() -> dict[str, str]:
    """Query name to SQL text, comments removed."""
    out = {}
    for folder in _FOLDERS:
        for path in sorted((_PACKAGE / folder).glob("*.sql")):
            text = re.sub(r"--[^\n]*", "", path.read_text()).strip()
            out[path.stem] = text
    return out


def _dependencies(name: str, files: dict[str, str]) -> list[str]:
    """Upstream queries of ``name`` in dependency order (each before its users)."""
    order: list[str] = []
    seen: set[str] = set()

    def visit(n: str) -> None:
        if n in seen:
            return
        seen.add(n)
        text = re.sub(r"'[^']*'", "''", files[n])
        for other in files:
            if other != n and re.search(rf"\b{re.escape(other)}\b", text):
                visit(other)
        order.append(n)

    visit(name)
    return order[:-1]


def reference_sql(name: str) -> str:
    """Self-contained SQL of query ``name`` over the raw tables."""
    files = sql_files()
    main = files[name]
    ctes = [f"{dep} as (\n{files[dep]}\n)" for dep in _dependencies(name, files)]
    if not ctes:
        return main
    if re.match(r"(?is)^with\s", main):
        return "with " + ",\n".join(ctes) + ",\n" + re.sub(r"(?is)^with\s+", "", main, count=1)
    return "with " + ",\n".join(ctes) + "\n" + main
