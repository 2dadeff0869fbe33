"""Each result stated a second time, as plain DuckDB SQL over the delivered tables.

The statements lie in the `sql` folders beside the code. They go row by row and ignore
efficiency, so they read as definitions, and the tests hold the Spark jobs to them. A line such
as `-- uses: billing_daily` makes other statements available under their names.
"""

import re
from pathlib import Path

LIBRARY_FOLDER = Path(__file__).resolve().parent

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statements(*folders: Path) -> dict[str, str]:
    """Load all statements under `folders`, keyed by name, with dependencies included as CTEs."""
    sql_by_name = {
        file.stem: file.read_text()
        for folder in folders
        for file in folder.rglob("sql/*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = [
            dep
            for line in _USES_PATTERN.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(
                cte for dep in direct_deps for cte in [*resolve_dependencies(dep), dep]
            )
        )

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})"
            for cte in [*resolve_dependencies(name), name]
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sql_by_name}
