"""Customer retention and future spend prediction.

Both models are trained on *snapshots*: a customer's purchase features at the end of a past cutoff month, labelled with
their subsequent revenue. Predictions use the same features computed as of the current month.
"""

import logging
import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import round_for_comparison, money_sum, money_sum_if
from tillbook.functions.months import month_index
from tillbook.models.holdout import split_holdout, latest_month_number
from tillbook.operators.metrics import order_revenue, revenue_by
from tillbook.sources.scratch import stage

_logger = logging.getLogger(__name__)

_MONTHS_PER_YEAR = 12
# Half-lives in months of the two exponentially weighted order rates; their difference captures the order trend.
_HALF_LIVES = {"short_rate": 2, "long_rate": 8}
# L2 penalties on the mean loss and on the summed loss. The latter limits overfitting on small training sets.
_RIDGE, _PRIOR = 1e-3, 1.0
# Digits beyond this precision are floating-point noise that varies with partitioning.
_STABLE_DECIMALS = 6


def _build_customer_snapshots(
    lines: DataFrame, cutoffs: Sequence[int], horizon: int
) -> DataFrame:
    """Return one row per cutoff and existing customer, with ``next_revenue`` over the following ``horizon`` months."""
    monthly_totals = order_revenue(lines).groupBy(
        "customer_id", month_index("invoice_month").alias("month")
    )
    monthly_totals = monthly_totals.agg(
        F.count("*").alias("orders"), money_sum("order_revenue").alias("revenue")
    )

    months_ago = F.col("cutoff") - F.col("month")
    orders = F.col("orders")
    revenue = F.col("revenue")
    is_past = months_ago >= 0
    # Each customer has at most one row per month here, so repartitioning by customer before the explode is skew-safe.
    totals_by_cutoff = monthly_totals.repartition("customer_id").withColumn(
        "cutoff", F.explode(F.lit(sorted(set(cutoffs))))
    )
    snapshots = totals_by_cutoff.groupBy("customer_id", "cutoff").agg(
        F.min(F.when(is_past, months_ago)).alias("recency"),
        F.max(F.when(is_past, months_ago + 1)).alias("tenure"),
        F.sum(F.when(is_past, orders)).alias("past_orders"),
        F.sum(F.when(months_ago == 0, orders).otherwise(0)).alias("recent_orders"),
        *(
            F.sum(F.when(is_past, orders * 0.5 ** (months_ago / half_life))).alias(name)
            for name, half_life in _HALF_LIVES.items()
        ),
        money_sum_if(is_past, revenue).alias("past_revenue"),
        money_sum_if(months_ago.between(0, horizon - 1), revenue).alias(
            "trailing_revenue"
        ),
        money_sum_if(months_ago.between(-horizon, -1), revenue).alias("next_revenue"),
    )
    return snapshots.filter(F.col("past_orders") > 0)


def _purchase_features() -> dict[str, Column]:
    tenure = F.col("tenure")
    features = {
        "log_recency": F.log1p("recency"),
        "log_tenure": F.log(tenure),
        "log_rate_while_active": F.log(
            F.col("past_orders") / (tenure - F.col("recency") + 2)
        ),
        "log_order_value": F.log1p(F.col("past_revenue") / F.col("past_orders")),
    }
    for name, half_life in _HALF_LIVES.items():
        weighted_months = (1 - 0.5 ** (tenure / half_life)) / (
            1 - 0.5 ** (1 / half_life)
        )
        features[f"log_{name}"] = F.log((F.col(name) + 0.1) / (weighted_months + 1))
    return features


def _fit_linear_model(
    examples: DataFrame,
    num_examples: int,
    features: Mapping[str, Column],
    label: Column,
    family: str,
) -> Column:
    """Fit a GLM and return its linear predictor as a column expression, so scoring needs no model object."""
    training_data = examples.select(
        *(column.alias(name) for name, column in features.items()), label.alias("label")
    )
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        training_data
    )
    model = GeneralizedLinearRegression(
        family=family, regParam=_RIDGE + _PRIOR / num_examples, tol=1e-4
    ).fit(vectors)
    intercept, *weights = (
        round(float(value), _STABLE_DECIMALS)
        for value in (model.intercept, *model.coefficients)
    )
    return sum(
        (weight * column for weight, column in zip(weights, features.values())),
        F.lit(intercept),
    )


def _fit_purchase_probability(
    examples: DataFrame, features: Mapping[str, Column]
) -> Column:
    """Fit a logistic regression for the probability of a repeat purchase.

    Fitting requires both classes. If either is missing, return the Laplace-smoothed purchase rate.
    """
    has_purchased = F.col("next_revenue") > 0
    num_buyers, num_non_buyers = examples.agg(
        F.count_if(has_purchased), F.count_if(~has_purchased)
    ).first()
    if not (num_buyers and num_non_buyers):
        _logger.warning(
            "%d past customers bought again and %d did not, so all get the same chance",
            num_buyers,
            num_non_buyers,
        )
        return F.lit((num_buyers + 1) / (num_buyers + num_non_buyers + 2))
    return 1 / (
        1
        + F.exp(
            -_fit_linear_model(
                examples,
                num_buyers + num_non_buyers,
                features,
                has_purchased.cast("double"),
                "binomial",
            )
        )
    )


def _fit_conditional_spend(examples: DataFrame) -> Column:
    """Fit a log-linear model of spend conditional on a purchase, up to a constant factor.

    If there are no repeat buyers to fit on, return each customer's mean monthly revenue.
    """
    buyers = examples.filter(F.col("next_revenue") > 0)
    if not (num_buyers := buyers.count()):
        _logger.warning(
            "No past customer bought again, so each one's monthly mean stands for their spend"
        )
        return F.col("past_revenue") / F.col("tenure")
    return F.exp(
        _fit_linear_model(
            buyers,
            num_buyers,
            _purchase_features(),
            F.log1p("next_revenue"),
            "gaussian",
        )
    )


def predict_customer_value(
    lines: DataFrame, months: int = 6, as_of: int | None = None
) -> DataFrame:
    """Return each customer's ``past_revenue`` and ``predicted_revenue`` for the ``months`` after the month ``as_of``.

    The prediction is the purchase probability times the conditional spend. Sales are seasonal, so both models are
    trained on the same months of an earlier year when there is enough history. Predictions are then scaled so that
    their total equals the trailing revenue times the growth ratio observed in the training period.
    """
    as_of = latest_month_number(lines) if as_of is None else as_of
    seasonal_cutoff = as_of - _MONTHS_PER_YEAR * math.ceil(months / _MONTHS_PER_YEAR)
    latest_complete_cutoff = as_of - months
    snapshots = stage(
        _build_customer_snapshots(
            lines, [seasonal_cutoff, latest_complete_cutoff, as_of], months
        )
    )

    cutoff_stats = snapshots.groupBy("cutoff").agg(
        F.max("tenure").alias("history"),
        F.try_divide(money_sum("next_revenue"), money_sum("trailing_revenue")).alias(
            "growth"
        ),
    )
    growth_by_cutoff = {
        row.cutoff: row.growth
        for row in cutoff_stats.collect()
        if row.history >= months and row.growth is not None
    }
    training_cutoff = (
        seasonal_cutoff
        if seasonal_cutoff in growth_by_cutoff
        else latest_complete_cutoff
    )
    examples = snapshots.filter(F.col("cutoff") == training_cutoff)

    score = _fit_purchase_probability(
        examples, _purchase_features()
    ) * _fit_conditional_spend(examples)
    scored = snapshots.filter(F.col("cutoff") == as_of).withColumn("score", score)
    scale_factor = scored.agg(
        F.try_divide(money_sum("trailing_revenue"), money_sum("score"))
    ).scalar()
    predicted_revenue = F.zeroifnull(
        round_for_comparison(
            F.col("score") * scale_factor * growth_by_cutoff.get(training_cutoff, 1.0)
        )
    )
    return scored.select(
        "customer_id", "past_revenue", predicted_revenue.alias("predicted_revenue")
    )


def backtest_customer_value(lines: DataFrame, months: int = 6) -> DataFrame:
    """Backtest ``predict_customer_value`` on the last ``months``, adding each customer's ``actual_revenue``."""
    training_lines, holdout_lines, as_of = split_holdout(lines, months)
    actuals = revenue_by(holdout_lines, ["customer_id"], "actual_revenue")
    predictions = predict_customer_value(training_lines, months, as_of)
    return predictions.join(actuals, "customer_id", "left").fillna(
        {"actual_revenue": 0.0}
    )


def predict_retention(lines: DataFrame, as_of: int | None = None) -> DataFrame:
    """Return the customers active in month ``as_of``, their order count and the ``probability`` of buying next month.

    The model is trained on the active customers of each of the previous twelve months. An indicator feature for the
    same calendar month a year earlier lets it adjust for seasonality.
    """
    as_of = latest_month_number(lines) if as_of is None else as_of
    active_snapshots = stage(
        _build_customer_snapshots(
            lines, range(as_of - _MONTHS_PER_YEAR, as_of + 1), 1
        ).filter(F.col("recent_orders") > 0)
    )
    features = {
        **_purchase_features(),
        "same_season": F.col("cutoff")
        .isin(as_of - _MONTHS_PER_YEAR, as_of)
        .cast("double"),
    }
    raw_probability = _fit_purchase_probability(
        active_snapshots.filter(F.col("cutoff") < as_of), features
    )
    probability = F.round(raw_probability, _STABLE_DECIMALS).alias("probability")
    return active_snapshots.filter(F.col("cutoff") == as_of).select(
        "customer_id", "recent_orders", probability
    )


def backtest_retention(lines: DataFrame) -> DataFrame:
    """Backtest ``predict_retention`` on the last month, adding whether each customer was ``retained``."""
    training_lines, holdout_lines, as_of = split_holdout(lines, 1)
    retained_customers = holdout_lines.select(
        "customer_id", F.lit(True).alias("retained")
    ).distinct()
    return (
        predict_retention(training_lines, as_of)
        .join(retained_customers, "customer_id", "left")
        .fillna({"retained": False})
    )
