"""Query plans: analyses, profiling reports and domain reports.

Some plans ship a ``<name>.sql`` file beside their code: the same result
stated in plain SQL over the tables as views, used to test the plan.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the SQL statement stored beside the plans as ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of all plans that ship a SQL statement."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )
