"""Reference SQL queries that define each job's expected output, run in DuckDB on the raw tables.

They live in a `sql` folder next to each job's code and assume the job's default parameters. They
favor clarity and correctness over speed, and the tests compare the Spark jobs' output against them.
"""

import re
from collections.abc import Sequence
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def load_sql(name: str, extra_folders: Sequence[Path] = ()) -> str:
    """Load the query in `<name>.sql`, recursively including the queries it depends on as CTEs."""
    folders = (PACKAGE_DIR, *extra_folders)
    paths = {
        path.stem: path for folder in folders for path in folder.glob("*/sql/*.sql")
    }
    query = paths[name].read_text("utf-8")
    dependencies = sorted(
        set(re.findall(r"\b(?:FROM|JOIN) (\w+)", query)) & paths.keys()
    )
    if not dependencies:
        return query
    ctes = ", ".join(
        f"{table} AS (\n{load_sql(table, extra_folders)})" for table in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
