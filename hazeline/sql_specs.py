"""Reference SQL queries, in the DuckDB dialect, that specify each job's expected output.

Each ``.sql`` file is located next to the job it describes and reads the input tables by name. A ``${name}``
placeholder expands to another file's query as a subquery. The tests compare job output against these queries.
"""

from pathlib import Path
from string import Template

_PACKAGE_DIR = Path(__file__).parent


def load_sql_spec(name: str) -> str:
    """Load the query in ``<name>.sql``, recursively inlining its dependencies as subqueries."""
    (path,) = _PACKAGE_DIR.rglob(f"{name}.sql")
    template = Template(path.read_text(encoding="utf-8"))
    return template.safe_substitute(
        {dep: f"(\n{load_sql_spec(dep)})" for dep in template.get_identifiers()}
    )
