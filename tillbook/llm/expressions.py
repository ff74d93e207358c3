"""Column expressions over texts that stay inside the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    The optimiser copies a plain column's expression to wherever it is used. Inside a function over an array, that
    would compute it again for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def words(text: Column | str) -> Column:
    """The array of what ASCII white space separates; empty for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\S+"), 0)


def sha256_concat(parts: Column, separator: str) -> Column:
    return F.sha2(F.array_join(parts, separator), 256)
