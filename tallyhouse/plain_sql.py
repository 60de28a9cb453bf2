"""Reference implementations of the exact queries, in plain DuckDB SQL over the input tables.

Each package keeps these statements in its `sql` directory, one file per result. They are written for
clarity rather than speed, and the tests validate the Spark jobs against them. Within a file, `$name`
expands to the statement with that name. A few shared statements read a relation, named in their first
line, that the including statement must define.
"""

from __future__ import annotations

from pathlib import Path
from string import Template


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load all SQL statements from the library and `extra_dirs`, keyed by name, with `$name` references expanded."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    templates = {
        file.stem: Template(file.read_text("utf-8"))
        for root in search_dirs
        for file in root.rglob("*.sql")
    }

    def expand(name: str) -> str:
        return templates[name].substitute(
            {ref: f"(\n{expand(ref)})" for ref in templates[name].get_identifiers()}
        )

    return {name: expand(name) for name in templates}
