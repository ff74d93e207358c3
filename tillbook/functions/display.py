"""Locale-independent formatting of values for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report formatting conventions.
CURRENCY_SIGN = "£"
NULL_PLACEHOLDER = "N/A"
LABEL_SEPARATOR = " - "
LABEL_DESCRIPTION_LENGTH = 20

_INTERMEDIATE_SCALE = 6


def _format_number(number: Column, decimals: int) -> Column:
    """Format a number with thousands separators, rounding half to even.

    Casting to decimal first prevents floating-point error from affecting how ties are rounded.
    """
    return F.format_number(
        number.try_cast(f"decimal(38, {_INTERMEDIATE_SCALE})"), decimals
    )


def currency_text(amount: Column, decimals: int = 0) -> Column:
    """Format an amount as currency, such as ``£1,204.50``, or ``N/A`` for null."""
    return F.coalesce(
        F.concat(F.lit(CURRENCY_SIGN), _format_number(amount, decimals)),
        F.lit(NULL_PLACEHOLDER),
    )


def percent_text(rate: Column) -> Column:
    """Format a fraction as a percentage, such as ``37.0%``, or ``N/A`` for null."""
    return F.coalesce(
        F.concat(_format_number(rate * 100, 1), F.lit("%")), F.lit(NULL_PLACEHOLDER)
    )


def product_label(
    stock_code: Column | str = "stock_code", description: Column | str = "description"
) -> Column:
    """Build a product's chart axis label. It is not necessarily unique, and is null if the description is null."""
    return F.concat(
        stock_code,
        F.lit(LABEL_SEPARATOR),
        F.substring(description, 1, LABEL_DESCRIPTION_LENGTH),
    )


def month_label(month: Column | str = "invoice_month") -> Column:
    """Format a month as a chart axis label, such as ``2024-11``."""
    return F.date_format(month, "yyyy-MM")
