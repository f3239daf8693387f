"""Reference SQL queries for validating job results with DuckDB.

Each query is stored next to its job as ``<job>.sql`` and reads views named after the input
tables. It expresses the result as directly as possible and shares no logic with the job. Shared
common table expressions (CTEs) are defined once, in the operators package.
"""

import re
from collections.abc import Iterator
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_CTE_PATTERN = re.compile(
    r"^(\w+) AS (?:MATERIALIZED )?\(\n.*?^\)", re.MULTILINE | re.DOTALL
)
_VALIDATION_CTES = (
    "log_messages",
    "message_envelopes",
    "message_headers",
    "judged_messages",
)


def load_check_statements() -> dict[str, str]:
    """Load a self-contained reference query for each job that has one, keyed by job name."""
    paths = [
        path
        for subdir in ("plans", "streaming")
        for path in (_PACKAGE_DIR / subdir).rglob("*.sql")
    ]
    return {path.stem: with_shared_ctes(path.read_text()) for path in sorted(paths)}


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that ``statement`` depends on."""
    definitions = [
        _load_shared_ctes()[name]
        for name in dict.fromkeys(_resolve_cte_dependencies(statement))
    ]
    if not definitions:
        return statement
    return "WITH " + ",\n".join(definitions) + f"\nSELECT * FROM (\n{statement})"


@cache
def _load_shared_ctes() -> dict[str, str]:
    paths = (_PACKAGE_DIR / "operators").glob("*.sql")
    ctes = {
        match[1]: match[0]
        for path in paths
        for match in _CTE_PATTERN.finditer(path.read_text())
    }
    # Validate repairs with the same CTEs as the change log, scoped to a nested WITH clause.
    validation_sql = ",\n".join(ctes[name] for name in _VALIDATION_CTES)
    repairs_sql = f"WITH {validation_sql.replace('change_log', 'dead_letter_repairs')}\nFROM {_VALIDATION_CTES[-1]}"
    return ctes | {"judged_repairs": f"judged_repairs AS (\n{repairs_sql}\n)"}


def _resolve_cte_dependencies(sql: str) -> Iterator[str]:
    """Yield the names of the shared CTEs that ``sql`` needs, dependencies first."""
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if name in _load_shared_ctes():
            yield from _resolve_cte_dependencies(_load_shared_ctes()[name])
            yield name
