"""Product analyses: rankings, ABC classification, price history, and entity resolution of stock codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import round_for_comparison, money_sum
from tillbook.functions.months import month_start
from tillbook.functions.parsing import is_present
from tillbook.operators.components import connected_components
from tillbook.operators.joins import skew_aware_join
from tillbook.operators.metrics import (
    TOP_PRODUCT_COUNT,
    product_revenue,
    revenue_by,
    top_products,
)
from tillbook.operators.ranking import (
    revenue_sort_order,
    with_position,
    with_revenue_rank,
)
from tillbook.operators.series import month_window
from tillbook.schema import MISSING_TEXT, PRODUCT_KEY
from tillbook.sources.scratch import stage


def filter_known_stock_codes(lines: DataFrame) -> DataFrame:
    """Drop lines with a missing stock code."""
    return lines.filter(F.col("stock_code") != MISSING_TEXT)


def build_product_catalogue(lines: DataFrame) -> DataFrame:
    """Return each stock code's most common description, distinct description count and revenue."""
    variants = lines.groupBy(*PRODUCT_KEY).agg(
        F.count("*").alias("lines"), money_sum("line_revenue").alias("revenue")
    )
    has_description = is_present(F.col("description"))
    most_common = F.min(
        F.when(has_description, F.struct(-F.col("lines"), "description"))
    )["description"]
    return variants.groupBy("stock_code").agg(
        most_common.alias("description"),
        F.count_if(has_description).alias("description_count"),
        money_sum("revenue").alias("total_revenue"),
    )


def canonical_product_ranking(lines: DataFrame) -> DataFrame:
    """Rank the catalogue by revenue per stock code, so description variants do not split a product's sales."""
    return with_revenue_rank(stage(build_product_catalogue(lines)))


def product_abc_classes(
    lines: DataFrame, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Rank stock codes by revenue and assign ABC classes by the cumulative revenue share of higher-ranked codes."""
    totals = revenue_by(lines, ["stock_code"], "total_revenue")
    ranked = with_position(
        totals,
        revenue_sort_order("total_revenue", "stock_code"),
        running_total="total_revenue",
    )

    def prior_share_below(threshold):
        # Scaled by 100, a percentage of an amount has no more decimals than the amount, so the boundary stays exact.
        prior_revenue = F.col("running_total") - F.col("total_revenue")
        return round_for_comparison(100 * prior_revenue) < round_for_comparison(
            100 * threshold * F.col("grand_total")
        )

    return ranked.select(
        "stock_code",
        "total_revenue",
        "position",
        F.try_divide("running_total", "grand_total").alias("cumulative_share"),
        F.when(prior_share_below(a_share), "A")
        .when(prior_share_below(b_share), "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def top_products_by_country_month(
    lines: DataFrame, n: int = TOP_PRODUCT_COUNT
) -> DataFrame:
    """Return the top ``n`` products per country and month, with their share of that group's revenue."""
    market_keys = ["invoice_month", "country"]
    top_per_market = skew_aware_join(
        top_products(lines, market_keys, n), revenue_by(lines, market_keys), market_keys
    )
    share = F.try_divide("total_revenue", "revenue").alias("revenue_share")
    return top_per_market.select(
        *market_keys, "position", *PRODUCT_KEY, "total_revenue", share
    )


def product_price_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each stock code's modal price, with ``valid_from`` and ``valid_to`` dates.

    A month's modal price is the one on the most lines, with ties going to the highest price. Months without sales
    do not close a period, and the latest period has a null ``valid_to``.
    """
    price_counts = (
        filter_known_stock_codes(lines)
        .groupBy("stock_code", "invoice_month", "unit_price")
        .count()
    )
    modal_prices = price_counts.groupBy("stock_code", "invoice_month").agg(
        F.max(F.struct("count", "unit_price"))["unit_price"].alias("unit_price")
    )
    product_window = month_window("stock_code")
    price_changed = ~F.col("unit_price").eqNullSafe(
        F.lag("unit_price").over(product_window)
    )
    periods = (
        modal_prices.withColumn("changed", price_changed)
        .withColumn("period", F.count_if("changed").over(product_window))
        .groupBy("stock_code", "period", "unit_price")
        .agg(
            F.min("invoice_month").alias("invoice_month"),
            F.count("*").cast("int").alias("selling_months"),
        )
    )
    return periods.select(
        "stock_code",
        month_start("invoice_month").alias("valid_from"),
        F.date_sub(month_start(F.lead("invoice_month").over(product_window)), 1).alias(
            "valid_to"
        ),
        "unit_price",
        "selling_months",
    )


def product_identity_groups(lines: DataFrame) -> DataFrame:
    """Group stock codes that are transitively connected by shared descriptions, and add group totals.

    Each code gets an edge only to the smallest code with the same description, which yields the same connected
    components as an edge between every pair.
    """
    products = stage(product_revenue(filter_known_stock_codes(lines)))
    with_description = products.filter(is_present(F.col("description")))
    min_codes = with_description.groupBy("description").agg(
        F.min("stock_code").alias("smallest_code")
    )
    edges = skew_aware_join(with_description, min_codes, ["description"]).select(
        "stock_code", "smallest_code"
    )
    components = connected_components(edges)

    members = (
        products.groupBy("stock_code")
        .agg(money_sum("total_revenue").alias("revenue"))
        .join(components.withColumnRenamed("node", "stock_code"), "stock_code", "left")
        .withColumn("group_code", F.coalesce("component", "stock_code"))
    )
    group_totals = members.groupBy("group_code").agg(
        F.count("*").alias("group_size"), money_sum("revenue").alias("group_revenue")
    )
    return skew_aware_join(
        members.select("stock_code", "group_code"), group_totals, ["group_code"]
    )
