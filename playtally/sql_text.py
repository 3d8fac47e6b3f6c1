"""Reference SQL in DuckDB's dialect, used to cross-check query results.

Each statement lives in the `sql` folder next to its query and reads the exported tables as views.
A `${name}` placeholder expands to another statement as a subquery.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_sql(name: str, *other_packages: Path) -> str:
    """Load `<name>.sql` and recursively expand its subquery placeholders."""
    paths = [
        path
        for package in (_PACKAGE, *other_packages)
        for path in package.glob(f"*/sql/{name}.sql")
    ]
    if len(paths) != 1:
        raise LookupError(f"Expected one statement named {name}, found {len(paths)}")
    statement = paths[0].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{load_sql(match[1], *other_packages)})",
        statement,
    )
