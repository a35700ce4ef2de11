"""Reference SQL (DuckDB dialect) stating what some jobs return, over the source tables
registered as views under their names. Tests run both and compare."""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of the reference query name.sql."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Names of all reference queries."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
