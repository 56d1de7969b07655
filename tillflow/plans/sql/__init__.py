"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file computes one job's result directly from the raw tables, registered
as views under their own names; the test suite runs it next to the Spark job.
A line ``-- include: NAME`` is replaced by the shared common-table
expressions in ``_NAME.sql`` (the customer dimension, valid lines and so on),
so every statement stays self-contained once expanded.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"^\s*-- include: (\w+)\s*$", re.M)


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` with its includes expanded."""

    def expand(text: str, seen: tuple[str, ...]) -> str:
        def sub(m: re.Match) -> str:
            part = m.group(1)
            if part in seen:
                raise ValueError(f"include loop at {part}")
            return expand(_text(f"_{part}"), seen + (part,)).rstrip() + "\n"

        return _INCLUDE.sub(sub, text)

    return expand(_text(name), ())
