"""Synthetic inputs shared by several test modules. Invalid values are intentional."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import (
    create_arrow_table,
    make_correction,
    make_message,
    make_sale,
    build_workbook,
)
from tillbook import schema

VALID_LINES = [
    ("1001", "A1", "RED MUG", "2", "2011-01-05 10:00:00", "5", "1", "UK"),
    ("1001", "A1", "RED MUG", "2", "2011-01-05 10:00:00", "5", "1", "UK"),
    (
        " 1002\t",
        " B2 ",
        " LARGE BLUE PICNIC BASKET\n",
        "1",
        "2011-01-31 23:59:59",
        "30",
        "2.0",
        " France ",
    ),
    ("1003", "A1", "RED MUG", "4", "2011-02-01 00:00:00", "5", "1", "UK"),
    (
        "1004",
        "B2",
        "LARGE BLUE PICNIC BASKET",
        "1",
        "2011-02-28 23:59:00",
        "30",
        "3",
        "Germany",
    ),
    ("1004", "A1", "RED MUG", "4", "2011-03-01 00:01:00", "5", "3", "Germany"),
    ("1005", "A1", "MUG, RED", "3", "2011-03-15 12:00:00", "5", "2", "France"),
    ("1006", "C3", None, "1", "2011-04-10 09:00:00", "8", "2", "France"),
    (None, "C3", None, "1", "2011-05-10 09:00:00", "4", "4.9", None),
    ("1007", "D4", "RIBBON", "2.75", "2011-07-04 09:00:00", "4", "4", "UK"),
]

REJECTED_LINES = {
    (
        "C1008",
        "A1",
        "RED MUG",
        "-2",
        "2011-01-06 10:00:00",
        "5",
        "1",
        "UK",
    ): "cancellation",
    (
        " c1009",
        "A1",
        "RED MUG",
        "2",
        "2011-01-06 10:00:00",
        "5",
        "1",
        "UK",
    ): "cancellation",
    (
        "1010",
        "A1",
        "RED MUG",
        "0",
        "2011-01-06 10:00:00",
        "5",
        "1",
        "UK",
    ): "non_positive_quantity",
    (
        "1011",
        "A1",
        "RED MUG",
        "-1",
        "2011-01-06 10:00:00",
        "5",
        "1",
        "UK",
    ): "non_positive_quantity",
    (
        "1012",
        "A1",
        "RED MUG",
        "1",
        "2011-01-06 10:00:00",
        "0",
        "1",
        "UK",
    ): "non_positive_price",
    (
        "1013",
        "A1",
        "RED MUG",
        "-1",
        "2011-01-06 10:00:00",
        "-5",
        "1",
        "UK",
    ): "non_positive_quantity",
    (
        "1014",
        "A1",
        "RED MUG",
        "1",
        "2011-01-06 10:00:00",
        "5",
        None,
        "UK",
    ): "no_customer",
    (
        "1015",
        "A1",
        "RED MUG",
        "1",
        "2011-01-06 10:00:00",
        "5",
        "guest",
        "UK",
    ): "no_customer",
    ("1016", "A1", "RED MUG", "1", "not a date", "5", "1", "UK"): "bad_date",
    (
        "1017",
        "A1",
        "RED MUG",
        "two",
        "2011-01-06 10:00:00",
        "5",
        "1",
        "UK",
    ): "bad_quantity",
    (
        "1018",
        "A1",
        "RED MUG",
        "1",
        "2011-01-06 10:00:00",
        "NaN",
        "1",
        "UK",
    ): "bad_price",
    (
        "1019",
        "A1",
        "RED MUG",
        "5d",
        "2011-01-06 10:00:00",
        "5",
        "1",
        "UK",
    ): "bad_quantity",
}

SMALL_EXPORT = [*VALID_LINES, *REJECTED_LINES]

_TABLE_SCHEMAS = {
    "raw_invoice_lines": schema.EXPORT_SCHEMA,
    "transaction_history": schema.FACT_SCHEMA,
    "invoice_feed": schema.FEED_SCHEMA,
    "invoice_corrections": schema.CORRECTION_SCHEMA,
    "invoice_workbooks": schema.DELIVERY_SCHEMA,
    "report_filters": schema.SELECTION_SCHEMA,
}

_COUNTRIES = [
    "Norvessa",
    "Norvessa",
    "Kaldria",
    "KALDRIA",
    "Île d'Ormay",
    "nan",
    "",
    None,
]
# U+FF21 sorts before U+1F381 by code point, but after it by UTF-16 code unit.
_STOCK_CODES = ["A", "A", "A", "B", "B", "C", "a", "nan", "", "\uff21", "\U0001f381"]
_DESCRIPTIONS = ["MUG", "MUG", "mug", "nan", "", None, "\U0001f381" * 25]


def write_dataset(data_dir: Path, **tables: list[tuple]) -> Path:
    """Write each table to ``data_dir`` as Parquet and return the directory. Omitted tables are written empty."""
    for name, table_schema in _TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), table_schema),
            data_dir / f"{name}.parquet",
        )
    return data_dir


def make_edge_case_history() -> list[tuple]:
    """Generate fact rows with ties, nulls, duplicates, reused invoice numbers and gaps between months."""
    choice = random.Random(7).choice
    months = [
        "2022-10",
        "2023-01",
        "2023-02",
        "2023-03",
        "2023-04",
        "2023-08",
        "2023-12",
        "2024-01",
        "2024-02",
    ]
    rows = []
    for order_id in range(150):
        order = {
            "time": f"{choice(months)}-{choice(['01', '14', '28'])} {choice(['00:00', '23:59'])}",
            "customer": choice([2**40] * 15 + list(range(-1, 30))),
            "invoice": choice([str(order_id), str(order_id), "nan", "", "7", "c7"]),
            "country": choice(_COUNTRIES),
        }
        for code in (choice(_STOCK_CODES) for _ in range(choice([1, 4, 12]))):
            description = choice(
                _DESCRIPTIONS if code in ("A", "a") else [f"ITEM {code}", None]
            )
            revenue = choice([0.1, 0.2, 0.3, 0.00001, 2.5, 1e6])
            rows.append(
                make_sale(revenue=revenue, code=code, description=description, **order)
            )
    chained_rows = [
        make_sale(
            "2024-03-05", 5, 100 + i, str(i), f"K{i * 7 % 20}", f"LINK {i + offset}"
        )
        for i in range(20)
        for offset in (0, 1)
    ]
    return rows + rows[::9] + chained_rows


def make_edge_case_feed() -> list[tuple]:
    """Generate late, early, invalid and redelivered messages, including identical payloads with different IDs."""
    choice = random.Random(11).choice
    days = ("2024-02-14", "2024-12-31", "2025-01-01", "2025-02-28", "2025-04-03")
    messages = [
        make_message(
            message_id,
            sent=(datetime(2025, 1, 1) + timedelta(hours=11 * message_id)).isoformat(),
            time=choice([None, *(f"{day} 12:00" for day in days)]),
            price=choice(
                [0.1, 0.1, 2.5, 2.5, 7.0, 7.0, 0.0, float("nan"), float("inf"), None]
            ),
            customer=choice([None, 2**60 + 1, 2**40, *range(12)]),
            invoice=choice(["7", " 7\u00a0", "8", "9", "10", "\tC7", "", None]),
            code=choice([None, " A", *"ABCDEFGHIJKLMN"]),
            quantity=choice([1.0, 1.0, 0.5, 1.5, 2.5, 3.0, -1.0, None]),
            country=choice(_COUNTRIES),
        )
        for message_id in range(400)
    ]
    return messages + messages[::5]


def write_edge_case_dataset(data_dir: Path) -> Path:
    export_rows = [
        *SMALL_EXPORT,
        (None,) * 8,
        ("",) * 8,
        ("\u3000", "\x1cA1\u00a0", "", ".5", "3/9/2011 2:30", "1E+1", "+7.", " "),
        ("1020", "A1", "RED MUG", "1", "2011-01-06T10:00", "5", "1", "UK"),
        ("999", "A1", "RED MUG", "1", "2011-01-06 10:00:00", "5", "1.5", "UK"),
        ("1021", "A1", "RED MUG", "1e999", "2011-02-30 10:00:00", "1,25", "#1", "UK"),
        ("C1022", "A1", "RED MUG", "-1", "2011-06-01", None, "1", "UK"),
        ("C1023", "D4", "RIBBON", "-1", "2011-07-04 08:59:59", "4", "4", "UK"),
        ("1024", None, None, "1", "2011-07-01", "4", "4", "UK"),
        ("C1025", None, None, "-1", "2011-07-02", "4", "4", "UK"),
    ]
    corrections = [
        make_correction("2025-02-01", invoice=" 7", time="2023-02-03", price=1.0),
        make_correction("2025-02-01", invoice="7", time="2023-02-03", price=1.0),
        make_correction("2025-01-01", invoice="7", time="2023-05-03", price=99.0),
        make_correction("2025-01-01", invoice="12", quantity=0.0),
        make_correction(
            "2025-01-01", invoice="new", time="2020-05-05", code=None, country=None
        ),
        make_correction("2025-01-01", invoice="c7"),
        *(
            make_correction("2025-01-01", invoice=invalid_invoice)
            for invalid_invoice in (None, " ", "nan")
        ),
    ]
    filter_rows = [
        (1, None, None, None),
        (2, None, None, []),
        (3, None, None, [None]),
        (
            4,
            date(2023, 2, 28),
            date(2023, 2, 1),
            ["Kaldria", "Kaldria", None, "", "nan"],
        ),
        (5, date(2023, 4, 1), date(2023, 3, 31), []),
        (6, date(2023, 5, 1), date(2023, 7, 1), None),
        (7, date(2023, 12, 31), None, ["Île d'Ormay", "Norvessa", "' OR 1=1 --"]),
    ]
    valid_workbook = build_workbook([schema.SOURCE_COLUMNS, *SMALL_EXPORT])
    received_files = [
        (3, valid_workbook),
        (2, valid_workbook),
        (2, valid_workbook),
        (1, valid_workbook[:-1]),
    ]
    deliveries = [
        (delivery_id, "lines.xlsx", datetime(2025, 1, day), content)
        for delivery_id, (day, content) in enumerate(received_files)
    ]
    return write_dataset(
        data_dir,
        raw_invoice_lines=export_rows,
        transaction_history=make_edge_case_history(),
        invoice_feed=make_edge_case_feed(),
        invoice_corrections=corrections,
        invoice_workbooks=deliveries,
        report_filters=filter_rows,
    )
