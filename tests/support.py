"""Test data builders and assertion helpers. All sales data in the tests is synthetic."""

import calendar
import io
import json
import math
import tempfile
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook import schema
from tillbook.session import session_builder


def create_local_session() -> SparkSession:
    """Create a local session tuned for short queries, where the optimising JIT compiler costs more than it saves."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    }
    spark = (
        session_builder("tillbook-tests")
        .master("local[*]")
        .config(map=spark_conf)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def month(text: str) -> date:
    """Return the month-end date for a string starting with ``YYYY-MM``."""
    year, month_number = int(text[:4]), int(text[5:7])
    return date(year, month_number, calendar.monthrange(year, month_number)[1])


def create_arrow_table(rows: Iterable[tuple], table_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(table_schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(table_schema),
    )


def create_df(
    spark: SparkSession, rows: Iterable[tuple], table_schema: StructType | str
) -> DataFrame:
    table_schema = (
        StructType.fromDDL(table_schema)
        if isinstance(table_schema, str)
        else table_schema
    )
    return spark.createDataFrame(create_arrow_table(rows, table_schema), table_schema)


def make_sale(
    time="2024-01-15",
    revenue=10.0,
    customer=1,
    invoice="1",
    code="A",
    description="MUG",
    country="Aland",
):
    """Build a fact table row with a quantity of one."""
    price = float(revenue)
    return (
        invoice,
        code,
        description,
        1,
        datetime.fromisoformat(time),
        month(time),
        price,
        price,
        customer,
        country,
    )


def fact(spark: SparkSession, sales: Iterable[tuple]) -> DataFrame:
    return create_df(spark, sales, schema.FACT_SCHEMA)


def make_typed_line(
    time="2025-01-15",
    price=10.0,
    customer=1,
    invoice="1",
    code="A",
    quantity=1.0,
    country="Aland",
):
    """Build a row of the eight source columns, typed as in the feed and corrections tables."""
    return (
        invoice,
        code,
        "MUG",
        quantity,
        time and datetime.fromisoformat(time),
        price,
        customer,
        country,
    )


def make_message(message_id: int, sent="2025-01-15", **line_fields):
    return (message_id, datetime.fromisoformat(sent), *make_typed_line(**line_fields))


def make_correction(issued_at: str, **line_fields):
    return (*make_typed_line(**line_fields), datetime.fromisoformat(issued_at))


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared to ten significant digits."""

    def sort_key(row):
        floats = [round(value, 6) for value in row if isinstance(value, float)]
        return [
            "" if isinstance(value, float) else repr(value) for value in row
        ], floats

    def values_equal(left, right):
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-10) if both_floats else left == right
        )

    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=sort_key
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, expected {len(expected)}: {actual[:5]}, {expected[:5]}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: Path) -> None:
    with duckdb.connect() as conn:
        for table_path in data_dir.glob("*.parquet"):
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        cursor = conn.execute(query)
        assert result_df.columns == [column[0] for column in cursor.description]
        assert_same_rows(result_df, cursor.fetchall())


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time in nanoseconds of every file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@dataclass
class JobMetrics:
    """Total input and shuffle-write rows across Spark jobs, plus peak per-task shuffle-read rows and execution memory."""

    rows_read: int = 0
    shuffled_rows: int = 0
    task_rows: int = 0
    task_bytes: int = 0


@contextmanager
def effort(spark: SparkSession) -> Iterator[JobMetrics]:
    """Collect event log metrics for the Spark jobs run inside the ``with`` block. Metrics are populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    job_metrics = JobMetrics()
    event_log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, event_log_conf
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield job_metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for event in Path(log_dir, "events").read_bytes().splitlines():
            if task_metrics := json.loads(event).get("Task Metrics"):
                job_metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
                job_metrics.shuffled_rows += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                job_metrics.task_rows = max(
                    job_metrics.task_rows,
                    task_metrics["Shuffle Read Metrics"]["Total Records Read"],
                )
                job_metrics.task_bytes = max(
                    job_metrics.task_bytes, task_metrics["Peak Execution Memory"]
                )


class CellXml(str):
    """Raw XML that follows a cell's reference attribute, for cells ``build_workbook`` cannot build from a Python value."""


_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_STYLES_XML = (
    f'<styleSheet {_MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy\\ hh:mm"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.00 &quot;days&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>'
)


def build_workbook(
    *sheets: list[Iterable], inline: bool = False, from_1904: bool = False
) -> bytes:
    """Build an ``.xlsx`` file. Sheet parts are numbered in reverse, so the first of two sheets is ``sheet2.xml``."""
    shared_strings: dict[str, int] = {}

    def render_cell(value):
        if isinstance(value, CellXml):
            return value
        if isinstance(value, datetime):
            epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
            return f's="1"><v>{(value - epoch) / timedelta(days=1):.10f}</v>'
        if not isinstance(value, str):
            return f"><v>{value}</v>"
        text = '<t xml:space="preserve">' + escape(value, {"\r": "&#13;"}) + "</t>"
        return (
            f't="inlineStr"><is>{text}</is>'
            if inline
            else f't="s"><v>{shared_strings.setdefault(text, len(shared_strings))}</v>'
        )

    def render_row(row_number, values):
        non_null_cells = (
            (chr(ord("A") + index), value)
            for index, value in enumerate(values)
            if value is not None
        )
        cells_xml = "".join(
            f'<c r="{column}{row_number}" {render_cell(value)}</c>'
            for column, value in non_null_cells
        )
        return f'<row r="{row_number}">{cells_xml}</row>'

    parts = {"styles.xml": _STYLES_XML}
    sheets_xml = ""
    relationships = {"styles": ("styles", "styles.xml")}
    for index, sheet in enumerate(sheets):
        path = f"worksheets/sheet{len(sheets) - index}.xml"
        rows_xml = "".join(
            render_row(row_number, values)
            for row_number, values in enumerate(sheet, start=1)
        )
        parts[path] = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        sheets_xml += f'<sheet name="Tab{index}" sheetId="{len(sheets) - index}" r:id="tab{index}"/>'
        relationships[f"tab{index}"] = ("worksheet", path)
    if shared_strings:
        parts["sharedStrings.xml"] = (
            f"<sst {_MAIN_XMLNS}>"
            + "".join(f"<si>{text}</si>" for text in shared_strings)
            + "</sst>"
        )
        relationships["strings"] = ("sharedStrings", "/xl/sharedStrings.xml")
    parts["workbook.xml"] = (
        f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">'
        f'<workbookPr date1904="{from_1904:d}"/><sheets>{sheets_xml}</sheets></workbook>'
    )
    rel_elements = (
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    parts["_rels/workbook.xml.rels"] = (
        f"<Relationships>{''.join(rel_elements)}</Relationships>"
    )

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, text in parts.items():
            archive.writestr(f"xl/{path}", text)
    return buffer.getvalue()
