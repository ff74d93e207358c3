"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each is named after its query and stored in the ``sql`` folder next to it. They favor simplicity over
scalability, and the tests validate the Spark jobs against them. A statement reads a dataset's tables
by name, and can include another statement as a subquery with ``{{statement_name}}``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
STATEMENT_NAMES = frozenset(_SQL_FILES)


def statement(name: str) -> str:
    """Load the named SQL statement with all references expanded."""
    return expand_references(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_references(sql: str) -> str:
    """Replace each ``{{name}}`` in ``sql`` with that statement as a parenthesized subquery."""
    return re.sub(r"\{\{(\w+)}}", lambda match: f"(\n{statement(match[1])})", sql)
