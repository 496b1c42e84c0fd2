"""Reference implementations of the jobs in plain DuckDB SQL.

Each `.sql` file sits next to its job and is written for clarity, not speed: self-joins where the
job uses window functions, full outer joins where it aggregates. The tests compare the results.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_FOLDERS = ("jobs/sql", "streaming/sql")
_USES_PATTERN = re.compile(r"^-- Uses: (.+)$", re.MULTILINE)


def build_query(name: str) -> str:
    """Build the complete query for `name`, which reads from views named after the raw tables.

    Dependencies in `-- Uses:` lines are resolved recursively and included as CTEs.
    """
    queries = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in _SQL_FOLDERS
        for file in resources.files(__package__).joinpath(folder).iterdir()
    }

    def resolve_deps(cte: str) -> list[str]:
        direct_deps = [
            dep
            for line in _USES_PATTERN.findall(queries[cte])
            for dep in line.split(", ")
        ]
        return [resolved for dep in direct_deps for resolved in resolve_deps(dep)] + [
            cte
        ]

    ctes = ",\n".join(
        f"{cte} AS (\n{queries[cte]})" for cte in dict.fromkeys(resolve_deps(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
