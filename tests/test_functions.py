import random
import sys
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, collect_rows
from tillbook.functions import display, months, parsing
from tillbook.functions.money import money_sum


def apply_column_function(spark, function, values, column_type="string"):
    return dict(
        collect_rows(
            create_df(spark, zip(values), f"value {column_type}").select(
                "value", function(F.col("value"))
            )
        )
    )


def test_strip_matches_python_str_strip(spark):
    whitespace = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if chr(code_point).isspace()
    ]
    boundary_chars = [
        *whitespace,
        "\u200b",
        "\ufeff",
        "\x00",
        "\x7f",
        "~",
        "é",
        "\U0001f381",
        "",
    ]
    values = [
        text
        for char in boundary_chars
        for text in (char, f"{char}a b", f"a b{char}", f"{char} a{char}b {char}")
    ]
    assert apply_column_function(spark, parsing.strip, values) == {
        value: value.strip() for value in values
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_read_number_parses_only_finite_decimals(spark, settings, ansi):
    settings("spark.sql.ansi.enabled", ansi)
    invalid_values = [
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "5d",
        "5f",
        "0x1p3",
        "1,25",
        "1 2",
        ".",
        "-",
        "e5",
        "1e",
        "٣",
        "",
        None,
    ]
    expected = {
        "12": 12.0,
        "-3.": -3.0,
        "+.85": 0.85,
        "1.5E-2": 0.015,
        "007": 7.0,
    } | dict.fromkeys(invalid_values)
    assert apply_column_function(spark, parsing.read_number, expected) == expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_read_timestamp_parses_only_valid_values_in_supported_formats(
    spark, settings, zone
):
    settings("spark.sql.session.timeZone", zone)
    new_york_dst_gap = datetime(2025, 3, 9, 2, 30)
    expected = {
        "2025-03-09 02:30:00": new_york_dst_gap,
        "2025-03-09T02:30": new_york_dst_gap,
        "3/9/2025 2:30": new_york_dst_gap,
        "03/09/2025 02:30": new_york_dst_gap,
        "2024-02-29": datetime(2024, 2, 29),
    }
    out_of_range = [
        "2025-02-30 10:00:00",
        "2025-01-01 24:00",
        "2025-01-01 23:59:60",
        "13/1/2025 1:00",
        "0000-01-01",
    ]
    malformed = [
        "2025",
        "2025-1-1",
        "2025-01-01 10",
        "2025-01-01 10:00:00Z",
        "3/9/2025",
        "45712",
        "today",
        "",
        None,
    ]
    expected |= dict.fromkeys(out_of_range + malformed)
    assert apply_column_function(spark, parsing.read_timestamp, expected) == expected


def test_read_timestamp_accepts_custom_formats(spark):
    parsed = apply_column_function(
        spark,
        lambda text: parsing.read_timestamp(text, [parsing.DAY_FIRST]),
        ["13/1/2025 1:05"],
    )
    assert parsed == {"13/1/2025 1:05": datetime(2025, 1, 13, 1, 5)}


def test_month_functions_return_month_end_dates(spark):
    previous_months = {
        date(2024, 3, 31): date(2024, 2, 29),
        date(2024, 4, 30): date(2024, 3, 31),
    }
    assert (
        apply_column_function(
            spark, lambda month: months.shift_month(month, -1), previous_months, "date"
        )
        == previous_months
    )

    month_ends = {
        date(2023, 12, 1): date(2023, 12, 31),
        date(2024, 1, 31): date(2024, 1, 31),
    }
    assert (
        apply_column_function(
            spark,
            lambda day: months.month_from_index(months.month_index(day)),
            month_ends,
            "date",
        )
        == month_ends
    )


def test_money_sum_is_exact_regardless_of_partitioning(spark):
    rng = random.Random(1)
    amounts = [
        Decimal(rng.randrange(1, 10**8)).scaleb(-rng.choice([6, 8]))
        for _ in range(5000)
    ]
    df = create_df(spark, zip(map(float, amounts)), "amount double")
    totals = {
        df.repartition(num_partitions).agg(money_sum("amount")).first()[0]
        for num_partitions in (1, 3, 17)
    }
    assert totals == {float(sum(amounts))}


def test_money_sum_does_not_overflow(spark):
    assert create_df(spark, [(1e30,), (2e30,)], "amount double").agg(
        money_sum("amount")
    ).first()[0] == pytest.approx(3e30)


def test_currency_and_percent_formatting_round_half_to_even(spark):
    pounds = {
        0.0: "£0",
        0.5: "£0",
        1.5: "£2",
        1234566.5: "£1,234,566",
        2.5000000001: "£2",
        None: "N/A",
    }
    assert (
        apply_column_function(spark, display.currency_text, pounds, "double") == pounds
    )

    pence = {1204.5: "£1,204.50", 2.675: "£2.68", 2.665: "£2.66", 0.004: "£0.00"}
    assert (
        apply_column_function(
            spark, lambda amount: display.currency_text(amount, 2), pence, "double"
        )
        == pence
    )

    percents = {
        0.37: "37.0%",
        0.0: "0.0%",
        0.0625: "6.2%",
        0.1875: "18.8%",
        None: "N/A",
    }
    assert (
        apply_column_function(spark, display.percent_text, percents, "double")
        == percents
    )


def test_product_label_truncates_description_by_code_points(spark):
    labels = {"\U0001f381" * 21: "B2 - " + "\U0001f381" * 20, "": "B2 - ", None: None}
    assert (
        apply_column_function(
            spark,
            lambda description: display.product_label(F.lit("B2"), description),
            labels,
        )
        == labels
    )
