"""Reference DuckDB SQL definitions of job outputs, written for clarity rather than speed.

Each definition is a ``.sql`` file next to its job. A ``-- uses: a, b as c`` line declares the other
definitions it reads as tables, with optional aliases.
"""

from __future__ import annotations

import re
from importlib.resources import files


def _read_definition(name: str) -> str:
    for package_dir in [*files("lowtide.plans").iterdir(), files("lowtide.streaming")]:
        if package_dir.is_dir() and package_dir.joinpath(f"{name}.sql").is_file():
            return package_dir.joinpath(f"{name}.sql").read_text("utf-8")
    raise LookupError(f"no SQL definition named {name}")


def _resolve_definitions(name: str) -> dict[str, str]:
    """Return the SQL of a definition and its dependencies, keyed by name, in dependency order."""
    ctes = {}
    for line in re.findall(r"^-- uses: (.+)$", _read_definition(name), re.MULTILINE):
        for dependency, _, alias in (
            entry.partition(" as ") for entry in line.split(", ")
        ):
            ctes |= _resolve_definitions(dependency)
            if alias:
                ctes[alias] = f"SELECT * FROM {dependency}\n"
    return ctes | {name: _read_definition(name)}


def definition(name: str, query: str | None = None) -> str:
    """Build one SQL statement over the source tables, with the named definition as a CTE.

    The statement runs ``query`` if given, and otherwise selects all rows from the definition.
    """
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_definitions(name).items()
    )
    return f"WITH {ctes}\n{query or f'SELECT * FROM {name}'}"
