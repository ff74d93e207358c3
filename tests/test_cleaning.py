from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.samples import REJECTED_LINES, SMALL_EXPORT, VALID_LINES
from tests.support import assert_same_rows, create_df, make_message, collect_rows
from tillbook.operators import cleaning
from tillbook.schema import EXPORT_SCHEMA, FACT_SCHEMA, FEED_SCHEMA, SOURCE_COLUMNS


@pytest.fixture
def export(spark):
    return create_df(spark, SMALL_EXPORT, EXPORT_SCHEMA)


def clean_modified_lines(spark, *overrides):
    template = dict(zip(EXPORT_SCHEMA.names, VALID_LINES[0]))
    rows = [(template | override).values() for override in overrides]
    return cleaning.clean_transactions(create_df(spark, rows, EXPORT_SCHEMA))


def test_valid_lines_become_fact_rows(export):
    clean_df = cleaning.clean_transactions(export)
    assert clean_df.schema.simpleString() == FACT_SCHEMA.simpleString()

    rows = collect_rows(clean_df)
    assert len(rows) == len(VALID_LINES)
    assert (
        rows.count(
            (
                "1001",
                "A1",
                "RED MUG",
                2,
                datetime(2011, 1, 5, 10),
                date(2011, 1, 31),
                5,
                10,
                1,
                "UK",
            )
        )
        == 2
    )
    assert (
        "nan",
        "C3",
        "nan",
        1,
        datetime(2011, 5, 10, 9),
        date(2011, 5, 31),
        4,
        4,
        4,
        "nan",
    ) in rows
    assert (
        "1007",
        "D4",
        "RIBBON",
        3,
        datetime(2011, 7, 4, 9),
        date(2011, 7, 31),
        4,
        11,
        4,
        "UK",
    ) in rows


def test_rejected_lines_keep_raw_values_and_first_rejection_reason(export):
    assert_same_rows(
        cleaning.rejected_lines(export),
        [(*line, reason) for line, reason in REJECTED_LINES.items()],
    )


def test_row_counts_match_cleaning_steps_in_order(export):
    assert collect_rows(cleaning.row_counts(export)) == [(22, 4, 2, 2, 4, 10)]

    df = cleaning.parse_lines(export)
    remaining_counts = []
    steps = (
        cleaning.drop_incomplete,
        cleaning.drop_anonymous,
        cleaning.drop_cancellations,
        cleaning.keep_positive_lines,
    )
    for step in steps:
        df = step(df)
        remaining_counts.append(df.count())
    assert remaining_counts == [18, 16, 14, 10]


def test_accepts_padded_headers_and_reordered_or_extra_columns(export):
    padded_df = export.toDF(*(f" {name} " for name in SOURCE_COLUMNS))
    messy_df = padded_df.select(
        F.lit("web").alias("Channel"), *reversed(padded_df.columns)
    )
    assert_same_rows(
        cleaning.clean_transactions(messy_df), cleaning.clean_transactions(export)
    )


def test_error_lists_all_missing_columns(export):
    with pytest.raises(cleaning.MissingColumnsError, match="Quantity, Country"):
        cleaning.clean_transactions(export.drop("country", "quantity"))


def test_revenue_is_computed_before_quantity_is_rounded_half_to_even(spark):
    clean_df = clean_modified_lines(
        spark, {"quantity": "0.5"}, {"quantity": "1.5"}, {"quantity": "2.5"}
    )
    assert_same_rows(
        clean_df.select("quantity", "line_revenue"), [(0, 2.5), (2, 7.5), (2, 12.5)]
    )


def test_customer_ids_are_truncated_to_integers_without_precision_loss(spark):
    expected_ids = {
        "-4.9": -4,
        "5000000000.9": 5_000_000_000,
        "9007199254740993": 2**53 + 1,
        " 1e17 ": 10**17,
    }
    clean_df = clean_modified_lines(
        spark, *({"customerid": raw_id} for raw_id in expected_ids)
    )
    assert_same_rows(clean_df.select("customer_id"), zip(expected_ids.values()))


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "change", [{"quantity": "3e9"}, {"customerid": "1e19"}, {"customerid": "-1e300"}]
)
def test_overflow_raises_only_for_valid_lines(spark, settings, ansi, change):
    settings("spark.sql.ansi.enabled", ansi)
    assert clean_modified_lines(spark, change | {"invoiceno": "C1"}).collect() == []
    with pytest.raises(SparkRuntimeException, match="too large"):
        clean_modified_lines(spark, change).collect()


def test_strict_cleaning_drops_null_keys_and_preserves_other_nulls(spark):
    messages = [
        make_message(1, country=None),
        make_message(1, country=None),
        make_message(2, invoice=None),
        make_message(3, code=None),
    ]
    feed_df = create_df(spark, messages, FEED_SCHEMA)
    assert collect_rows(
        cleaning.clean_messages(feed_df, null_text=None).select("message_id", "country")
    ) == [(1, None)]
    assert cleaning.clean_messages(feed_df).count() == 3
