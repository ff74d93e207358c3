"""Deterministic sums and comparisons of monetary amounts, independent of partitioning."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_PENCE_PER_POUND = 100.0
_UNITS_PER_PENNY = 1e8
_COMPARISON_SCALE = 4


def money_sum(amount: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum ``amount`` to ten decimal places, as an aggregate or ``over`` a window. Null if there are no values.

    The last digits of a plain floating-point sum depend on row order, which breaks ties arbitrarily and makes
    task retries non-deterministic. This sums whole and fractional pence separately as integer-valued doubles,
    which is exact for totals of up to 9e13 pounds. Unlike a decimal sum, it is as fast as a plain sum and does
    not overflow.
    """
    pence = (F.col(amount) if isinstance(amount, str) else amount) * _PENCE_PER_POUND
    whole_pence = F.rint(pence)
    whole_sum = F.sum(whole_pence)
    fraction_sum = F.sum(F.rint((pence - whole_pence) * _UNITS_PER_PENNY))
    if over is not None:
        whole_sum = whole_sum.over(over)
        fraction_sum = fraction_sum.over(over)
    return (whole_sum * _UNITS_PER_PENNY + fraction_sum) / (
        _PENCE_PER_POUND * _UNITS_PER_PENNY
    )


def money_sum_sql(column: str) -> str:
    """Return ``money_sum`` as a Spark SQL expression, for use in catalog views."""
    pence = f"{column} * {_PENCE_PER_POUND}D"
    whole_sum = f"sum(rint({pence}))"
    fraction_sum = f"sum(rint(({pence} - rint({pence})) * {_UNITS_PER_PENNY}D))"
    return f"(({whole_sum} * {_UNITS_PER_PENNY}D + {fraction_sum}) / {_PENCE_PER_POUND * _UNITS_PER_PENNY}D)"


def money_sum_if(condition: Column, amount: Column) -> Column:
    """Sum ``amount`` over the rows in a group that match ``condition``, or return 0 if none match."""
    return money_sum(F.when(condition, amount).otherwise(0.0))


def round_for_comparison(amount: Column | str) -> Column:
    """Round ``amount`` for ranking, so that totals equal to four decimal places tie."""
    return F.round(amount, _COMPARISON_SCALE)
