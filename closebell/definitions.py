"""Reference SQL definitions of the named queries, for validating results on a single machine.

Each package keeps them in its ``sql`` folder, written in DuckDB's dialect for the pinned settings. They
favour clarity over scalability, so they are independent of the Spark implementation. Within a
file, a ``$name`` placeholder expands to the definition of that name as a subquery.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path
from string import Template


def get_definition_names() -> set[str]:
    """Return the names of all SQL definitions, including shared subqueries."""
    return set(_files())


def get_definition_sql(name: str) -> str:
    """Render a definition as one self-contained SQL statement over views named after the input tables."""
    template = Template(_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            dependency: f"(\n{get_definition_sql(dependency)})"
            for dependency in template.get_identifiers()
        }
    )


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
