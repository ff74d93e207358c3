"""Data quality: raw export profiling, fact table tests, and detection of anomalies that cleaning does not remove."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import money_sum
from tillbook.functions.months import month_end
from tillbook.functions.parsing import is_present, read_number, read_timestamp, strip
from tillbook.operators.cleaning import is_cancellation, require_columns
from tillbook.operators.joins import skew_aware_join
from tillbook.operators.products import filter_known_stock_codes
from tillbook.operators.ranking import cumulative_distribution, quantile
from tillbook.operators.spreading import repartition_for_rows
from tillbook.schema import FACT_COLUMNS, ORDER_KEY, SOURCE_COLUMNS
from tillbook.sources.scratch import stage

_REVENUE_TOLERANCE = 0.0001
# A line with about this many duplicates is a hot key, counted across many tasks. This sample fraction detects it.
_HOT_LINE_MIN_COPIES = 2_000
_SKEW_SAMPLE_FRACTION = 0.005


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """Profile each source column: null, blank, padded and unparseable counts, distinct count and maximum length.

    Rows are grouped by value first, so each distinct value is stripped and parsed only once.
    """
    col_names = [name.lower() for name in SOURCE_COLUMNS]
    raw_strings = require_columns(raw).select(
        *(F.col(name).cast("string").alias(name) for name in col_names)
    )
    value_counts = (
        raw_strings.unpivot([], col_names, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )

    value = F.col("value")
    stripped = F.col("stripped")
    column_name = F.col("column_name")
    stripped_stats = value_counts.groupBy(
        "column_name", strip(value).alias("stripped")
    ).agg(
        F.sum("count").alias("rows"),
        F.sum(F.when(strip(value) != value, F.col("count"))).alias("padded"),
        F.max(F.length(value)).alias("length"),
    )
    is_unparseable = (
        F.when(stripped.isNull(), False)
        .when(column_name == "invoicedate", read_timestamp(stripped).isNull())
        .when(
            column_name.isin("quantity", "unitprice", "customerid"),
            read_number(stripped).isNull(),
        )
    )
    profile = stripped_stats.groupBy("column_name").agg(
        F.sum(F.when(stripped.isNull(), F.col("rows"))).alias("null_rows"),
        F.sum(F.when(stripped == "", F.col("rows"))).alias("blank_rows"),
        F.sum("padded").alias("padded_rows"),
        F.sum(F.when(is_unparseable, F.col("rows"))).alias("unreadable_rows"),
        F.count("stripped").alias("distinct_values"),
        F.max("length").alias("max_length"),
    )
    all_columns = raw.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(col_names)).alias("column_name")
    )
    count_cols = [
        name for name in profile.columns if name not in ("column_name", "max_length")
    ]
    return all_columns.join(profile, "column_name", "left").fillna(0, count_cols)


def _count_line_copies(lines: DataFrame) -> DataFrame:
    """Return each distinct line with its exact occurrence count in ``copies``.

    Most lines are unique, so they are repartitioned before aggregation. Only hot lines that would cause skew are
    pre-aggregated map-side. Sampling only chooses between the two paths and does not affect the counts.
    """
    lines = lines.select(*FACT_COLUMNS)
    sample_counts = (
        lines.sample(_SKEW_SAMPLE_FRACTION, seed=1).groupBy(*FACT_COLUMNS).count()
    )
    hot_keys = stage(
        sample_counts.filter(
            F.col("count") >= _HOT_LINE_MIN_COPIES * _SKEW_SAMPLE_FRACTION
        )
    )

    def count_copies(df: DataFrame) -> DataFrame:
        return df.groupBy(*FACT_COLUMNS).agg(F.count("*").alias("copies"))

    if hot_keys.isEmpty():
        return count_copies(repartition_for_rows(lines, lines.count(), *FACT_COLUMNS))
    cold, hot = (
        skew_aware_join(lines, hot_keys, FACT_COLUMNS, how)
        for how in ("left_anti", "left_semi")
    )
    return count_copies(
        repartition_for_rows(cold, lines.count(), *FACT_COLUMNS)
    ).unionByName(count_copies(hot))


def fact_data_tests(lines: DataFrame) -> DataFrame:
    """Run ten data tests in one aggregation of the fact table and return each test's failing row count."""
    expected_revenue = F.col("quantity") * F.col("unit_price")
    failure_conditions = {
        "invoice_no_present": ~is_present(F.col("invoice_no")),
        "stock_code_present": ~is_present(F.col("stock_code")),
        "description_present": ~is_present(F.col("description")),
        "country_present": ~is_present(F.col("country")),
        "quantity_positive": F.col("quantity") <= 0,
        "unit_price_positive": F.col("unit_price") <= 0,
        "not_cancelled": is_cancellation(),
        "month_matches": F.col("invoice_month") != month_end("invoice_timestamp"),
        "revenue_matches": F.abs(F.col("line_revenue") - expected_revenue)
        > _REVENUE_TOLERANCE,
    }
    failed_rows = {
        test: F.when(condition, F.col("copies"))
        for test, condition in failure_conditions.items()
    }
    failed_rows["no_repeats"] = F.col("copies") - 1
    totals = _count_line_copies(lines).agg(
        *(F.zeroifnull(F.sum(rows)).alias(test) for test, rows in failed_rows.items())
    )
    results = totals.unpivot([], list(failed_rows), "test_name", "failed_rows")
    return results.withColumn("passed", F.col("failed_rows") == 0)


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Find orders that contain exact duplicate lines, with the revenue that the duplicates add."""
    copies = F.col("copies")
    revenue = F.col("line_revenue")
    by_order = _count_line_copies(lines).groupBy(*ORDER_KEY)
    return by_order.agg(
        F.sum(copies).alias("line_count"),
        F.sum(copies - 1).alias("surplus_lines"),
        money_sum(revenue * copies).alias("order_revenue"),
        money_sum(revenue * (copies - 1)).alias("surplus_revenue"),
    ).filter(F.col("surplus_lines") > 0)


def split_invoices(lines: DataFrame) -> DataFrame:
    """Find invoice numbers that span months or customers, which cause the two average order values to differ.

    They are rare, so a cheap first pass identifies them and the distinct counts run only on their lines.
    """
    is_split = (F.min("invoice_month") < F.max("invoice_month")) | (
        F.min("customer_id") < F.max("customer_id")
    )
    split_keys = stage(
        lines.groupBy("invoice_no").agg(is_split.alias("varies")).filter("varies")
    )
    split_lines = skew_aware_join(lines, split_keys, ["invoice_no"], "left_semi")
    orders = split_lines.groupBy(*ORDER_KEY).agg(
        F.min("invoice_timestamp").alias("first_line"),
        F.max("invoice_timestamp").alias("last_line"),
        money_sum("line_revenue").alias("revenue"),
    )
    return orders.groupBy("invoice_no").agg(
        F.count("*").alias("order_count"),
        F.count_distinct("invoice_month").alias("month_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.min("first_line").alias("first_timestamp"),
        F.max("last_line").alias("last_timestamp"),
        money_sum("revenue").alias("revenue"),
    )


def monthly_controls(lines: DataFrame) -> DataFrame:
    """Compute monthly control totals for reconciling a copy of the fact table with its source."""
    return lines.groupBy("invoice_month").agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("total_quantity"),
        money_sum("line_revenue").alias("revenue"),
        F.min("invoice_timestamp").alias("first_timestamp"),
        F.max("invoice_timestamp").alias("last_timestamp"),
        F.count_if(F.isnull("description") | F.isnull("country")).alias(
            "null_text_lines"
        ),
    )


def country_spellings(lines: DataFrame) -> DataFrame:
    """Find case variants of each country's most common spelling. Filtering on that spelling misses their revenue."""
    countries = lines.groupBy("country").agg(
        F.count("*").alias("line_count"), money_sum("line_revenue").alias("revenue")
    )
    countries = countries.withColumn("folded", F.lower("country"))
    most_common = F.min(F.struct(-F.col("line_count"), "country"))["country"].alias(
        "usual_spelling"
    )
    variants = skew_aware_join(
        countries, countries.groupBy("folded").agg(most_common), ["folded"]
    )
    return variants.filter("country <> usual_spelling").select(
        "country", "usual_spelling", "line_count", "revenue"
    )


def duplicate_deliveries(files: DataFrame) -> DataFrame:
    """Find workbooks with the same content as one received earlier. Loading double-counts their lines."""
    digests = stage(
        files.select(
            "file_id",
            "file_name",
            "received_at",
            F.sha2("file_bytes", 256).alias("digest"),
        )
    )
    first_file_id = F.min(F.struct("received_at", "file_id"))["file_id"].alias(
        "first_file_id"
    )
    with_first_file = skew_aware_join(
        digests, digests.groupBy("digest").agg(first_file_id), ["digest"]
    )
    return with_first_file.filter("file_id <> first_file_id").drop("digest")


def feed_health(feed: DataFrame) -> DataFrame:
    """Count messages, redeliveries, and late and future-dated messages per send date, with the maximum delay."""
    messages = feed.groupBy("message_id", "sent_at", "invoicedate").count()
    sent_date = F.col("sent_at").cast("date")
    delay_days = F.datediff(sent_date, F.col("invoicedate").cast("date"))
    return messages.groupBy(sent_date.alias("sent_date")).agg(
        F.count("*").alias("message_count"),
        F.sum(F.col("count") - 1).alias("redeliveries"),
        F.count_if(delay_days > 0).alias("late_messages"),
        F.count_if(F.col("invoicedate") > F.col("sent_at")).alias(
            "future_dated_messages"
        ),
        F.max(delay_days).alias("max_delay_days"),
    )


def _product_value_stats(lines: DataFrame) -> DataFrame:
    """Compute each stock code's exact median quantity and price, maximum quantity, and minimum and maximum price."""
    measures = lines.select(
        "stock_code",
        F.col("quantity").cast("double"),
        F.col("unit_price").alias("price"),
    )
    measures = measures.unpivot("stock_code", ["quantity", "price"], "measure", "value")
    grouped = cumulative_distribution(
        measures, "value", ["stock_code", "measure"]
    ).groupBy("stock_code", "measure")
    stats = grouped.agg(
        quantile(0.5).alias("median"),
        F.min("value").alias("least"),
        F.max("value").alias("most"),
    )
    outputs = [
        ("median", "quantity"),
        ("most", "quantity"),
        ("median", "price"),
        ("least", "price"),
        ("most", "price"),
    ]
    aggs = (
        F.max(F.when(F.col("measure") == measure, F.col(stat))).alias(
            f"{stat}_{measure}"
        )
        for stat, measure in outputs
    )
    return stats.groupBy("stock_code").agg(*aggs)


def outlying_lines(
    lines: DataFrame, quantity_factor: float = 100, price_factor: float = 10
) -> DataFrame:
    """Find possible data entry errors: lines whose quantity or price is an outlier for their stock code.

    A quantity is an outlier if it exceeds ``quantity_factor * max(median, 1)``. A price is an outlier if it is above
    or below the median by a factor of more than ``price_factor``. A code's minimum and maximum values show whether
    it has any outliers, so only those few codes are joined back to the lines.
    """

    def is_qty_outlier(col_name: str) -> Column:
        return F.col(col_name) > quantity_factor * F.greatest(
            "median_quantity", F.lit(1.0)
        )

    def is_price_outlier(col_name: str) -> Column:
        return (
            F.round(
                F.greatest(col_name, "median_price")
                / F.least(col_name, "median_price"),
                6,
            )
            > price_factor
        )

    lines = filter_known_stock_codes(lines)
    has_outliers = (
        is_qty_outlier("most_quantity")
        | is_price_outlier("least_price")
        | is_price_outlier("most_price")
    )
    candidate_stats = _product_value_stats(lines).filter(has_outliers)
    medians = stage(
        candidate_stats.select("stock_code", "median_quantity", "median_price")
    )
    columns = (
        "invoice_no",
        "invoice_timestamp",
        "customer_id",
        "stock_code",
        "quantity",
        "unit_price",
        "line_revenue",
    )
    flags = {
        "quantity_outlier": is_qty_outlier("quantity"),
        "price_outlier": is_price_outlier("unit_price"),
    }
    flagged = skew_aware_join(
        lines.select(*columns), medians, ["stock_code"]
    ).withColumns(flags)
    return flagged.filter("quantity_outlier OR price_outlier")
