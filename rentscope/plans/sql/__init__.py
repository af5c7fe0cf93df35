"""DuckDB statements that state what a query returns, one ``<query>.sql`` file each.

They run over views named after the tables (``listings``, ``neighbourhoods``,
...) and serve as independent checks of the Spark queries.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The DuckDB statement for query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have a statement."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )
