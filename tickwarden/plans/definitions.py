"""Load the `.sql` files that define each query's expected result in plain DuckDB SQL.

Each file is named after the result it computes. A `$name` placeholder expands to `name.sql` as a subquery.
"""

from collections.abc import Iterable
from pathlib import Path
from string import Template


def sql_definitions(names: Iterable[str]) -> dict[str, str]:
    """Return the fully expanded SQL for each name that has a `.sql` file."""
    sql_files = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}

    def expand(name: str) -> str:
        template = Template(sql_files[name].read_text(encoding="utf-8"))
        return template.safe_substitute(
            {
                ref: f"(\n{expand(ref)})"
                for ref in template.get_identifiers()
                if ref in sql_files
            }
        )

    return {name: expand(name) for name in names if name in sql_files}
