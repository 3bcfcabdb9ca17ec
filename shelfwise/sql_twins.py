"""DuckDB reference SQL that defines the expected result of each named query.

A query's reference SQL is ``sql/<query>.sql`` in its package. It is written for clarity rather
than scale, and the tests compare the Spark result against it. Three macros are available:

* ``${other}``: the reference query of that name, inlined as a subquery
* ``$ratio(a, b)`` and ``$percent(a, b)``: the exact quotient, rounded half away from zero to two
  decimal places, which DuckDB's floating-point division can't guarantee
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)\}")
_QUOTIENT_MACRO_PATTERN = re.compile(r"\$(ratio|percent)\(([^(),]+), ([^(),]+)\)")


def has_reference_sql(name: str) -> bool:
    return name in _SQL_FILES


def get_reference_sql(name: str) -> str:
    """Return a query's SQL with all macros expanded. It expects views named after the tables."""
    sql = _QUOTIENT_MACRO_PATTERN.sub(
        _expand_quotient_macro, _SQL_FILES[name].read_text(encoding="utf-8").strip()
    )
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: f"(\n{get_reference_sql(match[1])}\n)", sql
    )


def _expand_quotient_macro(call: re.Match) -> str:
    scale_factor = 10_000 if call[1] == "percent" else 100
    numerator, denominator = (
        f"(({operand})::DECIMAL(30, 2) * 100)::HUGEINT" for operand in call.group(2, 3)
    )
    magnitude = f"(2 * {scale_factor} * abs({numerator}) + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    return f"((sign({numerator}) * sign({denominator}) * ({magnitude}))::BIGINT * 0.01)::DECIMAL(18, 2)"
