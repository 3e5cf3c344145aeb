"""Structured Streaming jobs over arriving crash rows.

Some jobs ship a ``<name>.sql`` file beside their code: the final table the
stream must reach, stated in plain SQL over the tables as views.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the SQL statement stored beside the streaming jobs as ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
