"""DuckDB reference SQL for validating query results against a second engine.

`<package>/expected/<name>.sql` defines the expected result of query `name`, favoring simplicity
over scalability. The statements read the exported tables as views, require the UTC time zone,
and may reference each other by name. A CTE named after another statement overrides it in all
statements that get inlined, so the same logic can be applied to different input rows.
"""

import re
from functools import cache
from importlib import resources

_PACKAGES = ("operators", "plans", "streaming", "quality", "analytics", "learning")
_CTE_PATTERN = re.compile(r"^(\w+) AS \(", re.MULTILINE)
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(FROM|JOIN) (\w+)")


def has_expected_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Approximate queries and ML models have none."""
    return name in _load_statements()


def expected_sql(name: str, cte_names: frozenset[str] = frozenset()) -> str:
    """Return the SQL for `name`, inlining referenced statements unless a CTE shadows them."""
    sql = _load_statements()[name]
    cte_names |= frozenset(_CTE_PATTERN.findall(sql))

    def inline_reference(match: re.Match[str]) -> str:
        keyword, table_name = match.groups()
        if table_name in cte_names or not has_expected_sql(table_name):
            return match.group()
        return f"{keyword} (\n{expected_sql(table_name, cte_names)})"

    return _TABLE_REFERENCE_PATTERN.sub(inline_reference, sql)


@cache
def _load_statements() -> dict[str, str]:
    root = resources.files(__package__)
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in (root / package / "expected").iterdir()
    }
