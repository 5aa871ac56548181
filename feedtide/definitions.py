"""Reference SQL definitions of the jobs.

Most jobs have a ``.sql`` file of the same name next to them, written in DuckDB SQL against views of
the input tables. These files favour readability over scalability and share no code with the jobs, so
they serve as both a specification and an independent test oracle.

In a file, ``${name}`` expands to another definition as a subquery. ``${pairs}`` expands to the poll
pairs to compare (default ``stored_pairs``); ``${name:other}`` expands ``name`` using ``other`` as its pairs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE = re.compile(r"\$\{(\w+)(?::(\w+))?\}")


@cache
def definition_files() -> dict[str, Path]:
    """Return the path of every SQL definition, keyed by name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def render_sql_definition(name: str, pairs: str = "stored_pairs") -> str:
    """Render the definition ``name`` as one SQL statement, expanding includes recursively."""
    template = definition_files()[pairs if name == "pairs" else name].read_text(
        encoding="utf-8"
    )
    return _INCLUDE.sub(
        lambda match: f"(\n{render_sql_definition(match[1], match[2] or pairs)})",
        template,
    )
