"""Time-based train/holdout split of fact lines, for evaluating models on unseen months."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.months import month_index, month_from_index


class Holdout(NamedTuple):
    earlier: DataFrame
    held_out: DataFrame
    # The ``month_index`` of the last training month.
    as_of: int


def latest_month_number(lines: DataFrame) -> int:
    """Return the ``month_index`` of the latest month with sales, or 0 if there are none."""
    return lines.agg(month_index(F.max("invoice_month"))).first()[0] or 0


def split_holdout(lines: DataFrame, months: int) -> Holdout:
    """Split ``lines`` into a training set and a holdout set of the last ``months`` calendar months."""
    as_of = latest_month_number(lines) - months
    is_train = F.col("invoice_month") <= month_from_index(F.lit(as_of))
    return Holdout(lines.filter(is_train), lines.filter(~is_train), as_of)
