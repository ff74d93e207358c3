"""Clean raw invoice lines, with typed or string columns, into fact lines.

Every step is a row-level transformation, so cleaning needs no shuffle and supports both batch and streaming input.
Duplicate lines are kept and cancellations are dropped rather than netted, so revenue is gross.
"""

from collections.abc import Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from tillbook.functions.months import month_end
from tillbook.functions.parsing import (
    DEFAULT_DATE_FORMATS,
    DateFormat,
    finite_or_null,
    read_number,
    read_timestamp,
    strip,
)
from tillbook.schema import FACT_COLUMNS, MISSING_TEXT, SOURCE_COLUMNS

# Column names after parsing, in the same order as SOURCE_COLUMNS.
PARSED_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_timestamp",
    "unit_price",
    "customer_number",
    "country",
)
_TEXT_COLUMNS = ("invoice_no", "stock_code", "description", "country")
_NUMBER_COLUMNS = ("quantity", "unit_price", "customer_number")

_INCOMPLETE_REASONS = ("bad_date", "bad_quantity", "bad_price", "missing_key")
_ANONYMOUS_REASONS = ("no_customer",)
_CANCELLED_REASONS = ("cancellation",)
_NON_POSITIVE_REASONS = ("non_positive_quantity", "non_positive_price")


class MissingColumnsError(ValueError):
    """Raised when the source is missing required columns."""

    def __init__(self, columns: Sequence[str]):
        super().__init__(
            f"The source lacks these expected columns: {', '.join(columns)}."
        )
        self.columns = tuple(columns)


def normalize_headers(raw: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from the column names."""
    return raw.toDF(*(name.strip() for name in raw.columns))


def missing_columns(raw: DataFrame) -> list[str]:
    """Return the required columns missing from ``raw``. Names are matched case-insensitively, as in Spark."""
    present = {name.strip().lower() for name in raw.columns}
    return [name for name in SOURCE_COLUMNS if name.lower() not in present]


def require_columns(raw: DataFrame) -> DataFrame:
    """Return ``raw`` with stripped column names, or raise ``MissingColumnsError`` listing all missing columns."""
    if missing := missing_columns(raw):
        raise MissingColumnsError(missing)
    return normalize_headers(raw)


def _resolve_source_columns(raw: DataFrame) -> list[str]:
    original_names = {name.lower(): name for name in raw.columns}
    return [original_names[name.lower()] for name in SOURCE_COLUMNS]


@cache
def _strip_column(name: str) -> Column:
    return strip(F.col(name).cast("string"))


def normalize_text(lines: DataFrame, null_text: str | None = MISSING_TEXT) -> DataFrame:
    """Strip the four text columns and fill missing values with ``null_text``."""
    return lines.withColumns(
        {
            name: F.coalesce(_strip_column(name), F.lit(null_text))
            for name in _TEXT_COLUMNS
        }
    )


def parse_invoice_date(
    lines: DataFrame, date_forms: Sequence[DateFormat] = DEFAULT_DATE_FORMATS
) -> DataFrame:
    """Convert ``invoice_timestamp`` to ``timestamp_ntz``. Unparseable values become null."""
    name = "invoice_timestamp"
    if isinstance(
        lines.schema[name].dataType, (TimestampNTZType, TimestampType, DateType)
    ):
        return lines.withColumn(name, F.col(name).cast("timestamp_ntz"))
    return lines.withColumn(name, _strip_column(name)).withColumn(
        name, read_timestamp(F.col(name), date_forms)
    )


def coerce_numbers(lines: DataFrame) -> DataFrame:
    """Convert quantity, price and customer number to doubles. Unparseable and non-finite values become null."""
    non_numeric_cols = [
        name
        for name in _NUMBER_COLUMNS
        if not isinstance(lines.schema[name].dataType, NumericType)
    ]
    numeric_exprs = {
        name: (
            read_number(F.col(name))
            if name in non_numeric_cols
            else finite_or_null(F.col(name).cast("double"))
        )
        for name in _NUMBER_COLUMNS
    }
    return lines.withColumns(
        {name: _strip_column(name) for name in non_numeric_cols}
    ).withColumns(numeric_exprs)


def _block_predicate_pushdown(lines: DataFrame, *names: str) -> DataFrame:
    """Prevent downstream filters on these columns from being pushed below their parsing.

    The optimizer would otherwise inline the parsing expressions into every predicate that references a column.
    It cannot push a filter through a generator, and a single-row generator has negligible overhead.
    """
    other_cols = [name for name in lines.columns if name not in names]
    return lines.select(*other_cols, F.inline(F.array(F.struct(*names))))


def parse_lines(
    raw: DataFrame,
    *,
    keep: Sequence[Column | str] = (),
    null_text: str | None = MISSING_TEXT,
    date_forms: Sequence[DateFormat] = DEFAULT_DATE_FORMATS,
) -> DataFrame:
    """Parse raw lines without filtering, returning ``keep``, ``PARSED_COLUMNS`` and ``customer_as_given``."""
    raw = require_columns(raw)
    column_mapping = dict(zip(PARSED_COLUMNS, map(F.col, _resolve_source_columns(raw))))
    column_mapping["customer_as_given"] = column_mapping["customer_number"]
    return (
        raw.select(
            *keep, *(source.alias(name) for name, source in column_mapping.items())
        )
        .transform(parse_invoice_date, date_forms)
        .transform(coerce_numbers)
        .transform(_block_predicate_pushdown, "invoice_timestamp", *_NUMBER_COLUMNS)
        .transform(normalize_text, null_text)
    )


def is_cancellation(invoice_no: Column | str = "invoice_no") -> Column:
    """Return whether the invoice number starts with C (case-insensitive), which marks a cancellation."""
    return F.substring(invoice_no, 1, 1).isin("C", "c")


@cache
def _rejection_rules() -> dict[str, Column]:
    """Map each rejection reason to its predicate on a parsed line, in order of precedence."""
    return {
        "bad_date": F.isnull("invoice_timestamp"),
        "bad_quantity": F.isnull("quantity"),
        "bad_price": F.isnull("unit_price"),
        "missing_key": F.isnull("invoice_no") | F.isnull("stock_code"),
        "no_customer": F.isnull("customer_number"),
        "cancellation": is_cancellation(),
        "non_positive_quantity": F.col("quantity") <= 0,
        "non_positive_price": F.col("unit_price") <= 0,
    }


def rejection_reason() -> Column:
    """Return the first rejection reason that applies to a parsed line, or null if the line is valid."""
    return F.coalesce(
        *(F.when(predicate, reason) for reason, predicate in _rejection_rules().items())
    )


def _drop_rejected(lines: DataFrame, reasons: Sequence[str]) -> DataFrame:
    rules = _rejection_rules()
    return lines.filter(~reduce(or_, (rules[reason] for reason in reasons)))


def drop_incomplete(lines: DataFrame) -> DataFrame:
    """Drop parsed lines with a null timestamp, quantity, price, invoice number or stock code."""
    return _drop_rejected(lines, _INCOMPLETE_REASONS)


def drop_anonymous(lines: DataFrame) -> DataFrame:
    """Drop parsed lines without a customer. This also excludes them from revenue."""
    return _drop_rejected(lines, _ANONYMOUS_REASONS)


def drop_cancellations(lines: DataFrame) -> DataFrame:
    return _drop_rejected(lines, _CANCELLED_REASONS)


def keep_positive_lines(lines: DataFrame) -> DataFrame:
    """Keep parsed lines whose unrounded quantity and price are both positive."""
    return _drop_rejected(lines, _NON_POSITIVE_REASONS)


def _raise_overflow_error(name: str) -> Column:
    return F.raise_error(
        F.concat(
            F.lit(f"{name} is too large for the fact table: "),
            F.col(name).cast("string"),
        )
    )


def integer_customer_id(lines: DataFrame) -> DataFrame:
    """Add ``customer_id``, the customer number truncated to an integer. A 64-bit overflow fails the job.

    Doubles lose integer precision from 2**53 upwards, so those values are re-parsed from the raw column as decimals.
    """
    number = F.col("customer_number")
    exact_id = (
        _strip_column("customer_as_given")
        .try_cast("decimal(38, 18)")
        .try_cast("bigint")
    )
    exceeds_double_precision = F.abs(number) >= 2.0**53
    customer_id = F.when(
        exceeds_double_precision,
        F.coalesce(exact_id, _raise_overflow_error("customer_number")),
    )
    return lines.withColumn("customer_id", customer_id.otherwise(number.cast("bigint")))


def add_line_revenue(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line_revenue", F.col("quantity") * F.col("unit_price"))


def add_invoice_month(lines: DataFrame) -> DataFrame:
    return lines.withColumn("invoice_month", month_end("invoice_timestamp"))


def project_fact(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select ``keep`` and the ten fact columns. Quantity is rounded half to even; a 32-bit overflow fails the job."""
    quantity = F.coalesce(
        F.rint("quantity").try_cast("int"), _raise_overflow_error("quantity")
    )
    return lines.withColumn("quantity", quantity).select(*keep, *FACT_COLUMNS)


def clean_transactions(
    raw: DataFrame,
    *,
    keep: Sequence[str] = (),
    null_text: str | None = MISSING_TEXT,
    date_forms: Sequence[DateFormat] = DEFAULT_DATE_FORMATS,
) -> DataFrame:
    """Return the valid lines of ``raw`` as fact lines, with the raw columns named in ``keep`` first.

    By default a missing invoice number or stock code is filled with ``nan`` and the line is kept. With
    ``null_text=None`` missing text stays null, and such lines are dropped.
    """
    return (
        parse_lines(raw, keep=keep, null_text=null_text, date_forms=date_forms)
        .transform(drop_incomplete)
        .transform(drop_anonymous)
        .transform(drop_cancellations)
        .transform(keep_positive_lines)
        .transform(integer_customer_id)
        .transform(add_line_revenue)
        .transform(add_invoice_month)
        .transform(project_fact, keep)
    )


def clean_messages(
    feed: DataFrame, *, null_text: str | None = MISSING_TEXT
) -> DataFrame:
    """Return the feed's valid lines with ``message_id`` and ``sent_at``, deduplicating redelivered messages."""
    return clean_transactions(
        feed, keep=("message_id", "sent_at"), null_text=null_text
    ).distinct()


def rejected_lines(
    raw: DataFrame, *, date_forms: Sequence[DateFormat] = DEFAULT_DATE_FORMATS
) -> DataFrame:
    """Return the raw lines that cleaning drops, with their original values and the rejection ``reason``."""
    raw = require_columns(raw)
    raw_record = F.struct(*_resolve_source_columns(raw)).alias("verbatim")
    validated = parse_lines(raw, keep=[raw_record], date_forms=date_forms).withColumn(
        "reason", rejection_reason()
    )
    return validated.filter(F.col("reason").isNotNull()).select("verbatim.*", "reason")


def row_counts(
    raw: DataFrame, *, date_forms: Sequence[DateFormat] = DEFAULT_DATE_FORMATS
) -> DataFrame:
    """Return a single row with the counts of raw lines, lines dropped by each cleaning step, and clean lines."""
    reason = F.col("reason")
    validated = parse_lines(raw, date_forms=date_forms).select(
        rejection_reason().alias("reason")
    )
    return validated.agg(
        F.count("*").alias("raw_rows"),
        F.count_if(reason.isin(*_INCOMPLETE_REASONS)).alias("incomplete_rows"),
        F.count_if(reason.isin(*_ANONYMOUS_REASONS)).alias("anonymous_rows"),
        F.count_if(reason.isin(*_CANCELLED_REASONS)).alias("cancelled_rows"),
        F.count_if(reason.isin(*_NON_POSITIVE_REASONS)).alias("non_positive_rows"),
        F.count_if(reason.isNull()).alias("clean_rows"),
    )
