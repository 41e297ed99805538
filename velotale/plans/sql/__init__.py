"""Reference SQL (DuckDB dialect) stating what jobs return, one file per job.

Each file reads the landed tables registered as views under their own
names.  A file may include another job's query as a subquery by writing
``{{name}}``; the text is substituted before the query runs.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _raw(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """The reference SQL text of job ``name``, includes expanded."""
    text = _raw(name)
    for _ in range(20):
        expanded = _INCLUDE.sub(lambda m: "(\n" + _raw(m.group(1)) + "\n)", text)
        if expanded == text:
            return expanded
        text = expanded
    raise ValueError(f"include cycle in {name}")


def available() -> list[str]:
    """Names of the jobs that have reference SQL (fragments start with an underscore)."""
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql") and not p.name.startswith("_")
    )
