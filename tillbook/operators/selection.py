"""Filter fact lines by month range and country, using a single selection or a table of saved selections."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.months import month_end, month_start
from tillbook.operators.metrics import revenue_by

SELECTION_KEY = ("filter_id",)


def filter_month_range(
    lines: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Keep lines from the month of ``start`` through the month of ``end``; an omitted bound is open-ended.

    On the stored fact table this prunes partitions, so other months are not read.
    """
    if start is not None:
        lines = lines.filter(F.col("invoice_month") >= month_start(F.lit(start)))
    if end is not None:
        lines = lines.filter(F.col("invoice_month") <= month_end(F.lit(end)))
    return lines


def filter_countries(
    lines: DataFrame, countries: Sequence[str] | None = None
) -> DataFrame:
    """Keep lines whose country exactly matches one of ``countries``, or all lines if none are given."""
    if isinstance(countries, str):
        raise TypeError("countries must be a list of names, not a single name.")
    return lines.filter(F.col("country").isin(*countries)) if countries else lines


@dataclass(frozen=True)
class Selection:
    """A filter on a range of whole months and a list of countries. The default selects everything.

    Values are passed to Spark as literals, never interpolated into SQL.
    """

    start: date | None = None
    end: date | None = None
    countries: Sequence[str] | None = ()

    def apply(self, lines: DataFrame) -> DataFrame:
        return filter_countries(
            filter_month_range(lines, self.start, self.end), self.countries
        )


def join_selections(df: DataFrame, selections: DataFrame) -> DataFrame:
    """Join each row to every saved selection that matches its month and country, adding ``filter_id``.

    All selections are handled in one pass with an equi-join. A selection gets one join key per listed country,
    or a null wildcard key if it lists none; each row matches on both its own country and the wildcard. Spark
    broadcasts the selections if they are small enough, and otherwise splits the skewed keys of a shuffle join.
    """
    wildcard = F.lit(None).cast("string")
    selection_keys = F.when(
        F.size("countries") > 0, F.array_distinct(F.array_compact("countries"))
    )
    keyed_selections = selections.select(
        "filter_id",
        month_start("start_date").alias("_from"),
        month_end("end_date").alias("_through"),
        F.explode(selection_keys.otherwise(F.array(wildcard))).alias("_filed_under"),
    )

    country = F.col("country")
    month = F.col("invoice_month")
    row_keys = F.when(country.isNull(), F.array(wildcard)).otherwise(
        F.array(wildcard, country)
    )
    join_conditions = [
        F.col("_place").eqNullSafe(F.col("_filed_under")),
        F.isnull("_from") | (month >= F.col("_from")),
        F.isnull("_through") | (month <= F.col("_through")),
    ]
    return (
        df.withColumn("_place", F.explode(row_keys))
        .join(keyed_selections, join_conditions)
        .select("filter_id", *df.columns)
    )


def revenue_per_selection(
    lines: DataFrame, selections: DataFrame, *keys: str
) -> DataFrame:
    """Pre-aggregate revenue by month, country and ``keys``, then apply ``join_selections``.

    The sum keeps the name ``line_revenue``, so the result can replace lines in metrics that need no other columns.
    """
    grain = list(dict.fromkeys(("invoice_month", "country", *keys)))
    return join_selections(revenue_by(lines, grain, "line_revenue"), selections)


def combine_selection_metrics(
    selections: DataFrame, *metric_dfs: DataFrame
) -> DataFrame:
    """Combine ``metric_dfs`` into one row per saved selection, with null for any metric missing for a selection."""
    combined = selections.select("filter_id")
    for metric_df in metric_dfs:
        combined = combined.unionByName(metric_df, allowMissingColumns=True)
    return combined.groupBy("filter_id").agg(
        *(F.max(name).alias(name) for name in combined.columns[1:])
    )
