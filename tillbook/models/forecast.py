"""Monthly revenue forecasts per country.

Most countries have too little data to estimate their own seasonality, and one wholesale order can double a month's
revenue. Seasonality and trend are therefore estimated from the total order volume across all countries. A country's
forecast is the expected total order volume times its median monthly ratio of revenue to total order volume.
"""

from collections.abc import Mapping
from statistics import mean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import money_sum, money_sum_if
from tillbook.functions.months import month_index, month_from_index
from tillbook.models.holdout import split_holdout, latest_month_number
from tillbook.operators.joins import skew_aware_join
from tillbook.operators.metrics import order_revenue, revenue_by
from tillbook.sources.scratch import checkpoint

_MONTHS_PER_YEAR = 12
# Length of the trailing window used to estimate the current level; odd, so the median is a single month's value.
_RECENT_MONTHS = 9


def forecast_order_volume(
    monthly_orders: Mapping[int, int], as_of: int, month: int
) -> float:
    """Forecast the order count for ``month`` as the recent mean times a seasonal factor.

    ``monthly_orders`` maps month indices to order counts. The seasonal factor compares ``month`` with the recent
    months in prior years. A prior year is used only if it has orders in all of those months.
    """
    recent_months = [
        index
        for index in range(as_of - _RECENT_MONTHS + 1, as_of + 1)
        if index in monthly_orders
    ]
    if not recent_months:
        return 0.0
    lags = range(_MONTHS_PER_YEAR, month - min(monthly_orders) + 1, _MONTHS_PER_YEAR)
    lags = [
        lag
        for lag in lags
        if all(index - lag in monthly_orders for index in (*recent_months, month))
    ]
    level = mean(monthly_orders[index] for index in recent_months)
    if not lags:
        return float(level)
    prior_level = mean(
        monthly_orders[index - lag] for index in recent_months for lag in lags
    )
    return level * mean(monthly_orders[month - lag] for lag in lags) / prior_level


def forecast_country_revenue(
    lines: DataFrame, months: int = 3, as_of: int | None = None
) -> DataFrame:
    """Return each country's ``forecast_revenue`` for the ``months`` months after the month index ``as_of``.

    ``baseline_revenue``, the mean of the last twelve months, is included as a naive forecast for comparison.
    """
    as_of = latest_month_number(lines) if as_of is None else as_of
    country_months = order_revenue(lines, ["country"]).groupBy(
        "country", month_index("invoice_month").alias("month")
    )
    country_months = checkpoint(
        country_months.agg(
            F.count("*").alias("orders"), money_sum("order_revenue").alias("revenue")
        )
    )
    monthly_orders = dict(
        country_months.filter(F.col("month") <= as_of)
        .groupBy("month")
        .sum("orders")
        .collect()
    )

    month, revenue = F.col("month"), F.col("revenue")
    recent_months = [
        index for index in monthly_orders if index > as_of - _RECENT_MONTHS
    ]
    ratios = F.sort_array(
        F.array(
            *(
                money_sum_if(month == index, revenue) / monthly_orders[index]
                for index in recent_months
            )
        )
    )
    median_ratio = (
        (ratios[(len(recent_months) - 1) // 2] + ratios[len(recent_months) // 2]) / 2
        if recent_months
        else F.lit(0.0)
    )
    country_stats = country_months.groupBy("country").agg(
        (
            money_sum_if(month.between(as_of - _MONTHS_PER_YEAR + 1, as_of), revenue)
            / _MONTHS_PER_YEAR
        ).alias("baseline_revenue"),
        median_ratio.alias("usual_yield"),
    )

    volume_forecasts = [
        F.struct(
            F.lit(index).alias("month"),
            F.lit(forecast_order_volume(monthly_orders, as_of, index)).alias("traffic"),
        )
        for index in range(as_of + 1, as_of + months + 1)
    ]
    return country_stats.select("*", F.inline(F.array(*volume_forecasts))).select(
        "country",
        month_from_index(month).alias("invoice_month"),
        "baseline_revenue",
        (F.col("usual_yield") * F.col("traffic")).alias("forecast_revenue"),
    )


def backtest_country_revenue(lines: DataFrame, months: int = 3) -> DataFrame:
    """Backtest ``forecast_country_revenue`` on the last ``months`` months, adding ``actual_revenue``."""
    train, holdout, as_of = split_holdout(lines, months)
    join_keys = ["country", "invoice_month"]
    actual = revenue_by(holdout, join_keys, "actual_revenue")
    forecast = forecast_country_revenue(train, months, as_of)
    return skew_aware_join(forecast, actual, join_keys, "left").fillna(
        {"actual_revenue": 0.0}
    )
