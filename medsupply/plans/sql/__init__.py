"""Reference SQL (DuckDB dialect) stating what queries return, used to test them."""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def queries_with_sql() -> dict[str, str]:
    """Query name → SQL over the delivered tables, for every query with reference SQL."""
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            out[entry.name[:-4]] = composed(entry.name[:-4])
    return out


def composed(name: str) -> str:
    """A query's SQL with the shared pipeline views it uses prepended as CTEs."""
    body = load(name)
    if body.lstrip().upper().startswith("WITH") or "-- standalone" in body:
        return body
    return load("_pipeline") + "\n" + body
