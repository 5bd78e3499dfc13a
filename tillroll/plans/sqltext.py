"""Building blocks for the DuckDB statements that state each result in SQL.

Each analysis module keeps a plain SQL statement of what it computes, written
for DuckDB over the raw tables registered as views under their table names.
The test suite runs those statements and compares them with the Spark jobs.
These helpers keep the repeated parts (deduplicated tables, exact rounding)
written once.
"""

from __future__ import annotations


def distinct_table(name: str) -> str:
    """A derived table of the distinct rows of ``name``, aliased as ``name``."""
    return f"(SELECT DISTINCT * FROM {name})"


def ratio(num: str, den: str, scale: int = 2, precision: int = 20) -> str:
    """SQL for ``num / den`` rounded half away from zero, exactly.

    ``num`` and ``den`` must be integer-valued expressions.
    """
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    factor = 10 ** scale
    unit = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    q = f"((2 * abs({n}) * {factor} + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    return (f"(CASE WHEN ({d}) = 0 THEN NULL ELSE "
            f"CAST(CAST({signed} AS DECIMAL(38,0)) * {unit} AS DECIMAL({precision},{scale})) END)")


def pct(num: str, den: str) -> str:
    """SQL for 100·num/den to two places; both integer-valued."""
    return ratio(f"100 * ({num})", den, 2)


def cents(money: str) -> str:
    """An exact money amount as integer cents."""
    return f"CAST(({money}) * 100 AS HUGEINT)"
