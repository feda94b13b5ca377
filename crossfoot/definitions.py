"""Reference SQL definitions of the queries.

Each package keeps them in its `sql` directory, written in DuckDB's dialect against the export
tables. They are not optimised for scale, so they are short enough to serve as documentation, and
the tests compare their results with the Spark jobs. A `-- uses: a, b` directive makes statements
a and b available as CTEs.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _text(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(statement: str) -> dict[str, str]:
    """Return the statement's direct and transitive dependencies in topological order."""
    dependencies: dict[str, str] = {}
    for names in _USES_PATTERN.findall(statement):
        for name in names.split(", "):
            dependencies |= _resolve_dependencies(_text(name)) | {name: _text(name)}
    return dependencies


def inline_dependencies(statement: str) -> str:
    """Return the statement with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def has_definition(name: str) -> bool:
    """Check whether a SQL definition with this name exists."""
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Load the named SQL definition with its dependencies inlined."""
    return inline_dependencies(_text(name))
