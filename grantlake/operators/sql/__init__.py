"""Reference SQL (DuckDB dialect) stating what each query returns.

``warehouse.sql`` derives the cleaned warehouse tables from the raw
extracts as common table expressions; every other file is the query body
that follows it.  Text queries name the stop-word list with a
``/*STOP_WORDS*/`` marker, filled in with the list the operators use.  Tests run these over the same raw tables and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "warehouse")
