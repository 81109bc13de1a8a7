"""Reference SQL for the reports with a fully stated result.

Each ``<query>.sql`` file in this folder states, in plain SQL over the raw
tables registered as views under their own names, what the Spark plan of the
same name returns. The SQL uses the naive forms (ranked windows, range joins,
per-month state) so that it checks the distributed rewrites independently.
"""

from __future__ import annotations

from importlib import resources


USES = "-- uses: "


def reference_sql(name: str) -> str:
    """The reference SQL text for one report.

    A first line ``-- uses: a, b`` names other reports whose SQL it reads as tables."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    if not text.startswith(USES):
        return text
    first, text = text.split("\n", 1)
    used = ", ".join(f"{other} AS ({reference_sql(other)})" for other in first.removeprefix(USES).split(", "))
    return f"WITH {used} SELECT * FROM ({text})"


def reference_sql_names() -> list[str]:
    """Names of all reports that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
