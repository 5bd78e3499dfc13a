"""Exactly rounded ratios as Spark column expressions.

Reports round half away from zero. Doing that in floating point, or through
Spark's decimal division (which rounds once at six or more places before the
final rounding), can land on the wrong side of a half. Here the ratio is
rounded with one exact integer division on decimals::

    q = (2·|n|·10^s + |d|) div (2·|d|)        # floor of |n|/|d|·10^s + 1/2
    result = sign(n)·sign(d) · q / 10^s

``div`` on decimals computes the floor of the exact quotient, so the result is
exact for any operands that fit ``decimal(38, s)``. Everything stays a
built-in expression and runs inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"
# The rounded quotient fits a long. Keeping it at 19 digits keeps the final
# multiplication by 10^-scale within 38 digits, so Spark never trims the scale.
_QUOTIENT = "decimal(19,0)"


def _as_column(x) -> Column:
    if isinstance(x, Column):
        return x
    return F.expr(x) if isinstance(x, str) else F.lit(x)


def _ratio_sql(num: str, den: str, scale: int, result_precision: int) -> str:
    """The same expression as :func:`ratio` as SQL text, parsed in one call."""
    n = f"CAST(({num}) AS DECIMAL(38,6))"
    d = f"CAST(({den}) AS DECIMAL(38,6))"
    two = "CAST(2 AS DECIMAL(38,0))"
    factor = f"CAST({10 ** scale} AS DECIMAL(38,0))"
    q = f"CAST((({two} * abs({n}) * {factor} + abs({d})) div ({two} * abs({d}))) AS DECIMAL(19,0))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    unit = (f"CAST('0.{'0' * (scale - 1)}1' AS DECIMAL({scale + 1},{scale}))" if scale
            else "CAST(1 AS DECIMAL(1,0))")
    value = f"CAST({signed} * {unit} AS DECIMAL({result_precision},{scale}))"
    return f"CASE WHEN {d} = 0 THEN NULL ELSE {value} END"


def _as_decimal(c: Column) -> Column:
    """Exact operand: integers widen to decimal(38,0); decimals keep scale."""
    return c.cast("decimal(38,6)")


def ratio(num, den, scale: int = 2, result_precision: int = 20) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places.

    NULL when ``den`` is 0 or either side is NULL. Operands are taken with six
    decimals, so the result is exact for money, counts and times. Both sides may be integer
    or decimal columns, or SQL expressions given as text (built in one call);
    the result is ``decimal(result_precision, scale)``.
    """
    if isinstance(num, str) and isinstance(den, str):
        return F.expr(_ratio_sql(num, den, scale, result_precision))
    n = _as_decimal(_as_column(num))
    d = _as_decimal(_as_column(den))
    factor = F.lit(Decimal(10) ** scale).cast(_WIDE)
    top = F.lit(2).cast(_WIDE) * F.abs(n) * factor + F.abs(d)
    bottom = F.lit(2).cast(_WIDE) * F.abs(d)
    q = F.call_function("div", top, bottom).cast(_QUOTIENT)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    unit = F.lit(Decimal(1).scaleb(-scale)) if scale else F.lit(Decimal(1))
    value = (signed * unit).cast(f"decimal({result_precision},{scale})")
    return F.when(d == 0, F.lit(None)).otherwise(value)


def pct(num, den, scale: int = 2) -> Column:
    """``100·num/den`` rounded half away from zero; NULL if ``den`` is 0."""
    if isinstance(num, str) and isinstance(den, str):
        return ratio(f"CAST(({num}) AS DECIMAL(38,6)) * 100", den, scale)
    return ratio(_as_column(num).cast("decimal(38,6)") * 100, den, scale)


def exact_mean(total, count, scale: int) -> Column:
    """Mean from an exact sum and a count, rounded half away from zero."""
    return ratio(total, count, scale)
