"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``<job>.sql`` file beside the job code states in plain SQL what the job
returns, over views named after the input tables.  A file may build on other
jobs' SQL, listed in a ``-- uses:`` line; :func:`reference_sql` inlines those
as common table expressions so the statement only needs the input tables.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def available() -> list[str]:
    """Jobs with reference SQL (files starting with ``_`` are shared building blocks)."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


@lru_cache(maxsize=None)
def _body(name: str) -> tuple[str, tuple[str, ...]]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    uses: list[str] = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses += [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
    return text.strip().rstrip(";"), tuple(uses)


def _order(name: str, seen: list[str]) -> None:
    for dep in _body(name)[1]:
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def reference_sql(name: str) -> str:
    """A self-contained statement for the job ``name``."""
    deps: list[str] = []
    _order(name, deps)
    body = _body(name)[0]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)[0]}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
