"""Reference SQL definitions that the tests use to validate the exact queries.

Each is written in DuckDB SQL and stored in the `sql` folder next to its query. They favour clarity
over speed and can reference the input tables and each other by name. If the first line is
`-- events: <name>`, the output of that definition overrides the collected events.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in sorted(files)}


def list_definition_names() -> list[str]:
    return list(_load_sql_statements())


def build_definition_sql(name: str) -> str:
    """Build a single SQL statement for `name` that depends only on the input tables."""
    ctes = [
        f"web_events AS ({build_definition_sql(override)})"
        for override in _get_event_overrides(name)
    ]
    for dep in _resolve_dependencies(name):
        body = (
            build_definition_sql(dep)
            if dep != name and _get_event_overrides(dep)
            else _load_sql_statements()[dep]
        )
        ctes.append(f"{dep} AS MATERIALIZED (\n{body})")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _get_event_overrides(name: str) -> list[str]:
    return re.findall(r"\A-- events: (\w+)", _load_sql_statements()[name])


def _resolve_dependencies(name: str) -> list[str]:
    """Return the dependencies of `name`, then `name`. Those overriding events are not expanded."""
    table_refs = re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_sql_statements()[name])
    sources = [source for source in table_refs if source in _load_sql_statements()]
    dependencies = [
        dep
        for ref in sources
        for dep in ([ref] if _get_event_overrides(ref) else _resolve_dependencies(ref))
    ]
    return list(dict.fromkeys([*dependencies, name]))
