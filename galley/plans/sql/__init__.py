"""Reference SQL of the jobs, for DuckDB over the source tables registered as views.

Each ``<job>.sql`` states what the job of the same name returns.  Shared CTE lists
live in ``*_base.sql``; a job file names the bases it builds on in a first line
``-- bases: demand pricing ...``.  :func:`reference_sql` returns the complete text.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
BASE_ORDER = ("demand", "pricing", "orders", "reconcile")


def _bases(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- bases:"):
        named = first.split(":", 1)[1].split()
        return [b for b in BASE_ORDER if b in named]
    return []


def reference_sql(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    parts = [(HERE / f"{b}_base.sql").read_text() for b in _bases(text)]
    return "\n".join(parts + [text])


def reference_names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.endswith("_base"))
