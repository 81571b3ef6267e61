"""Reference implementations of the jobs in plain DuckDB SQL, not designed to scale.

A job whose result can be expressed exactly in SQL has a `.sql` file named after it next to its
module. These files use the common table expressions (CTEs) in `plans/inputs.sql`.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_CTE_PATH = Path(__file__).parent / "plans" / "inputs.sql"


def plain_sql(job: Callable) -> str | None:
    """Return a job's SQL query over views named after the input tables, or None if it has none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return prepend_ctes(path.read_text(encoding="utf-8")) if path.exists() else None


def prepend_ctes(query: str) -> str:
    """Prepend the shared CTEs that `query` depends on, directly or transitively."""
    required_ctes: list[str] = []
    for definition in reversed(
        _CTE_PATH.read_text(encoding="utf-8").strip().split(",\n\n")
    ):
        name = re.search(r"^(\w+) AS \(", definition, re.MULTILINE)[1]
        if re.search(rf"(?i)\b(FROM|JOIN) {name}\b", " ".join([query, *required_ctes])):
            required_ctes.insert(0, definition)
    prefix = "WITH " + ",\n".join(required_ctes) if required_ctes else ""
    return f"{prefix}\nSELECT * FROM (\n{query}\n)"
