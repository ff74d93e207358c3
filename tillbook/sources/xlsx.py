"""Parse the first worksheet of an ``.xlsx`` file into rows of strings. Spark has no reader for the format.

This module is serialized to the executors with the task, so it imports only the standard library.
"""

import io
import math
import posixpath
import re
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree

# Built-in date and time number formats (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^]]*]|[\\_*].')
MAX_SHEET_COLUMNS = 16_384


def first_tab(content: bytes) -> dict[int, list[str | None]]:
    """Return the first worksheet's non-empty rows, keyed by sheet row number. Missing and empty cells are None.

    A corrupt file raises before any row is returned. The format limits a sheet to about a million rows.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook = _WorkbookContext(archive)
        rows, row_number = {}, 0
        for row in _iter_elements(
            archive, workbook.first_sheet, f"{workbook.namespace}row"
        ):
            row_number = int(row.get("r", row_number + 1))
            if cells := workbook.cells(row):
                rows[row_number] = cells
        return rows


class _WorkbookContext:
    """Workbook-level data needed to decode cells: shared strings, date styles and the date system."""

    def __init__(self, archive: zipfile.ZipFile):
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        parts = {}
        for relationship in ElementTree.fromstring(
            archive.read("xl/_rels/workbook.xml.rels")
        ):
            path = posixpath.normpath(
                posixpath.join("/xl", relationship.get("Target"))
            ).lstrip("/")
            parts[relationship.get("Id")] = parts[
                posixpath.basename(relationship.get("Type"))
            ] = path

        sheet = workbook.find("{*}sheets/{*}sheet")
        self.first_sheet = parts[
            next(value for name, value in sheet.items() if name.endswith("}id"))
        ]
        self.namespace = workbook.tag.removesuffix("workbook")
        self._from_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.iterfind("{*}workbookPr")
        )
        self._strings, self._date_styles = [], set()
        if "sharedStrings" in parts:
            self._strings = list(
                map(
                    self._text,
                    _iter_elements(
                        archive, parts["sharedStrings"], f"{self.namespace}si"
                    ),
                )
            )
        if "styles" in parts:
            self._date_styles = _date_styles(
                ElementTree.fromstring(archive.read(parts["styles"]))
            )

    def cells(self, row: ElementTree.Element) -> list[str | None]:
        values, column_number = {}, 0
        for cell in row.iter(f"{self.namespace}c"):
            address = cell.get("r")
            column_number = (
                _parse_column_number(address.rstrip("0123456789"))
                if address
                else column_number + 1
            )
            if value := self._value(cell):
                values[column_number] = value
        return [values.get(i) for i in range(1, max(values, default=0) + 1)]

    def _value(self, cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._text, cell))
        raw_value = cell.findtext(f"{self.namespace}v")
        if not raw_value or cell_type == "e":
            return None
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type == "b":
            return "TRUE" if raw_value == "1" else "FALSE"
        if cell_type != "n":
            return raw_value
        return (
            _format_date_serial(raw_value, self._from_1904)
            if cell.get("s", "0") in self._date_styles
            else _format_number(raw_value)
        )

    def _text(self, string_item: ElementTree.Element) -> str:
        """Return the plain text or concatenated rich text runs, excluding phonetic hints."""
        elements = (string_item, *string_item.findall(f"{self.namespace}r"))
        return "".join(
            element.findtext(f"{self.namespace}t", "") for element in elements
        )


def _iter_elements(archive: zipfile.ZipFile, part: str, tag: str):
    """Stream the elements matching ``tag`` without keeping the whole document in memory."""
    with archive.open(part) as document:
        for _, element in ElementTree.iterparse(document):
            if element.tag == tag:
                yield element
                element.clear()


def _date_styles(styles: ElementTree.Element) -> set[str]:
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        symbols = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", "")).lower()
        is_date_format[int(custom_format.get("numFmtId"))] = any(
            symbol in symbols for symbol in "ymdhs"
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


def _parse_column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 1 <= number <= MAX_SHEET_COLUMNS:
        raise ValueError(f"column {letters!r} lies outside the sheet")
    return number


def _format_number(raw_value: str) -> str:
    """Format whole numbers without a decimal point or exponent, and return other values unchanged."""
    if raw_value.isdigit():
        return raw_value
    try:
        number = Decimal(raw_value)
    except ArithmeticError:
        return raw_value
    return (
        str(int(number))
        if math.isfinite(number) and number == number.to_integral_value()
        else raw_value
    )


def _format_date_serial(raw_value: str, from_1904: bool) -> str:
    """Convert an Excel date serial to an ISO timestamp, to the nearest second. Out-of-range values are left as is."""
    try:
        days = float(raw_value)
        # The 1900 date system includes the nonexistent 29 February 1900, which shifts every later serial by a day.
        epoch = (
            datetime(1904, 1, 1)
            if from_1904
            else datetime(1899, 12, 31 if days < 60 else 30)
        )
        return (epoch + timedelta(seconds=math.floor(days * 86_400 + 0.5))).isoformat(
            " "
        )
    except (OverflowError, ValueError):
        return raw_value
