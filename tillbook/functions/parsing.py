"""Lenient parsers for strings, numbers and timestamps. Invalid values become null instead of failing the job.

Results do not depend on the session's locale, time zone or ANSI mode.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schema import MISSING_TEXT

# Unicode whitespace, no-break spaces and the separators U+001C to U+001F. U+3000 is the highest such code point.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d)?)?\z"


class DateFormat(NamedTuple):
    """A timestamp format: a regex matching the whole value, and a replacement that converts it to ISO format."""

    pattern: str
    as_iso: str


MONTH_FIRST = DateFormat(
    r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?:\d\d)\z", "$3-$1-$2 $4"
)
DAY_FIRST = DateFormat(MONTH_FIRST.pattern, "$3-$2-$1 $4")
DEFAULT_DATE_FORMATS = (MONTH_FIRST,)


def strip(text: Column) -> Column:
    """Remove all leading and trailing whitespace. Spark's ``trim`` only removes plain spaces.

    Trimming by a character set is slow, so it is skipped for values that start and end with visible ASCII.
    """
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(F.lit(b"!"), F.lit(b"~"))
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITESPACE)))


def is_present(text: Column) -> Column:
    """Check that a fact table string is not null, empty or the missing-value sentinel. Never returns null."""
    return text.isNotNull() & ~text.isin("", MISSING_TEXT)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null.

    Infinity times 0 is NaN. Avoiding a conditional lets Spark evaluate ``number`` only once.
    """
    return F.nanvl(number + number * 0, F.lit(None))


def read_number(text: Column) -> Column:
    """Parse a trimmed string as a finite double. The regex rejects values a cast would accept, such as ``5d``."""
    return finite_or_null(F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double")))


def read_timestamp(
    text: Column, forms: Sequence[DateFormat] = DEFAULT_DATE_FORMATS
) -> Column:
    """Parse a trimmed string in ISO format or one of ``forms`` as a wall-clock timestamp, or null if invalid.

    Casting directly to ``timestamp_ntz`` preserves times that fall in a daylight saving gap.
    """
    iso_text = F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text)
    for fmt in forms:
        iso_text = iso_text.when(
            text.rlike(fmt.pattern), F.regexp_replace(text, fmt.pattern, fmt.as_iso)
        )
    return iso_text.try_cast("timestamp_ntz")
