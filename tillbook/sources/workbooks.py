"""Read invoice workbooks into DataFrames.

The input is a DataFrame of files with ``file_id`` and ``file_bytes``. Executors parse the files in parallel into
*sheet rows*; header validation, column mapping and all later steps run in Spark on those rows.
"""

import logging
import re
from collections.abc import Iterable, Mapping
from itertools import chain, count

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from tillbook.schema import SOURCE_COLUMNS
from tillbook.sources import xlsx
from tillbook.sources.dataset import file_stream_reader
from tillbook.sources.folders import Folder
from tillbook.sources.scratch import new_scratch_path, stage

cloudpickle.register_pickle_by_value(xlsx)
_log = logging.getLogger(__name__)

OK = "ok"
MISSING_COLUMNS = "missing_columns"
UNREADABLE = "unreadable"
FILE_LINEAGE = "_file_id"
ROW_LINEAGE = "_sheet_row"
OTHER_CELLS = "_other_cells"

_HEADER_ROW = 1
_ROWS_PER_BATCH = 10_000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _files(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    reader = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files_df = reader.options(
        pathGlobFilter="*.[xX][lL][sS][xX]", recursiveFileLookup=True
    ).load(str(folder))
    return files_df.select(
        F.col("path").alias("file_id"), F.col("content").alias("file_bytes")
    )


def read_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the ``.xlsx`` files in a folder, using each file's path as its ``file_id``.

    Spark silently skips some files; ``find_skipped_files`` reports those.
    """
    return _files(spark.read, folder)


def read_workbook_files_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the streaming equivalent of ``read_workbook_files``."""
    return _files(file_stream_reader(spark), folder)


def find_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a sheet row with an ``error`` for each ``.xlsx`` file in a folder that ``read_workbook_files`` skips.

    Spark skips zero-byte files and those with a path component that starts with a dot or an underscore. By
    convention such a name marks an incomplete upload, so the file is reported but not loaded.
    """
    root = Folder(spark, str(folder))
    xlsx_paths = [path for path in root.all_paths() if path.lower().endswith(".xlsx")]
    read_paths = set(
        read_workbook_files(spark, folder)
        .select("file_id")
        .toArrow()["file_id"]
        .to_pylist()
    )
    skipped_paths = [
        path for path in xlsx_paths if path not in read_paths and root.is_file(path)
    ]

    def get_skip_reason(path: str) -> str:
        hidden = re.search("/[._]", path.removeprefix(root.path))
        return (
            "a name in its path starts with a dot or an underscore"
            if hidden
            else "it has zero bytes"
        )

    columns = {
        "file_id": pa.array(skipped_paths, pa.string()),
        "error": pa.array(map(get_skip_reason, skipped_paths), pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).withColumn(
        "sheet_row", F.lit(_HEADER_ROW)
    )


def parse_sheet_rows(files_df: DataFrame) -> DataFrame:
    """Parse workbooks into rows keyed by ``file_id`` and ``sheet_row``, resolving headers once per file.

    Every file yields exactly one row numbered 1, with its stripped ``headers`` or the ``error`` that made it
    unreadable. Data rows have a column for each expected header (using the leftmost if it is duplicated), plus
    ``extra_cells`` aligned with ``extra_headers``. ``complete`` flags rows from files with all expected headers.
    """
    string_list_type = pa.list_(pa.string())
    column_types = (
        pa.int32(),
        string_list_type,
        pa.string(),
        pa.bool_(),
        string_list_type,
        string_list_type,
    )
    column_types += (pa.string(),) * len(SOURCE_COLUMNS)
    names = (
        "file_id",
        "sheet_row",
        "headers",
        "error",
        "complete",
        "extra_headers",
        "extra_cells",
        *SOURCE_COLUMNS,
    )
    null_cells = (None,) * (len(names) - names.index("extra_headers"))

    def parse_file(file_id, content):
        try:
            rows = xlsx.first_tab(content)
        except MemoryError:
            raise
        except Exception as exc:
            yield file_id, _HEADER_ROW, None, f"{type(exc).__name__}: {exc}", False, *null_cells
            return
        headers = [cell and cell.strip() for cell in rows.pop(_HEADER_ROW, [])]
        expected_indices = [
            headers.index(name) if name in headers else xlsx.MAX_SHEET_COLUMNS
            for name in SOURCE_COLUMNS
        ]
        extra_indices = [
            i
            for i, header in enumerate(headers)
            if header not in (None, *SOURCE_COLUMNS)
        ]
        is_complete = max(expected_indices) < len(headers)
        extra_headers = [headers[i] for i in extra_indices]
        yield file_id, _HEADER_ROW, headers, None, is_complete, *null_cells
        for row_number, cells in rows.items():
            values = [
                cells[i] if i < len(cells) else None
                for i in extra_indices + expected_indices
            ]
            yield file_id, row_number, None, None, is_complete, extra_headers, values[
                : len(extra_indices)
            ], *values[len(extra_indices) :]

    def to_record_batch(rows, id_type):
        return pa.record_batch(
            [pa.array(*column) for column in zip(zip(*rows), (id_type, *column_types))],
            names,
        )

    def parse_batches(batches):
        for batch in batches:
            file_ids, contents = batch.columns
            row_buffer = []
            for file_id, content in zip(file_ids, contents):
                for row in parse_file(file_id.as_py(), content.as_py()):
                    row_buffer.append(row)
                    if len(row_buffer) == _ROWS_PER_BATCH:
                        yield to_record_batch(row_buffer, file_ids.type)
                        row_buffer = []
            if row_buffer:
                yield to_record_batch(row_buffer, file_ids.type)

    spark_types = files_df.schema["file_id"].dataType, *map(
        from_arrow_type, column_types
    )
    schema = StructType([StructField(*column) for column in zip(names, spark_types)])
    return files_df.select("file_id", "file_bytes").mapInArrow(parse_batches, schema)


def load_workbooks(files_df: DataFrame) -> DataFrame:
    """Parse workbooks once and return their sheet rows, staged for reuse.

    Invalid files are logged, and the ``check_headers`` report for all files is written to the shared scratch folder.
    """
    sheet_df = stage(parse_sheet_rows(files_df))
    report_path = new_scratch_path(files_df.sparkSession, "workbook-check")
    check_headers(sheet_df).write.parquet(report_path)
    num_invalid = log_invalid_files(sheet_df)
    _log.log(
        logging.WARNING if num_invalid else logging.INFO,
        "%d workbooks have a problem; see %s",
        num_invalid,
        report_path,
    )
    return sheet_df


def log_invalid_files(sheet_df: DataFrame) -> int:
    """Log each file that is unreadable or missing expected columns, and return the count."""
    num_invalid = 0
    for file in (
        check_headers(sheet_df)
        .where(F.col("status") != OK)
        .hint("rebalance")
        .toLocalIterator()
    ):
        reason = (
            f"is unreadable ({file.error})"
            if file.error
            else f"lacks {', '.join(file.missing_columns)}"
        )
        _log.warning("Workbook %s %s", file.file_id, reason)
        num_invalid += 1
    return num_invalid


def _expected_headers() -> Column:
    return F.lit(list(SOURCE_COLUMNS))


def _get_cell_by_header(header: str) -> Column:
    """Return the value in the leftmost column named ``header``, or null if the file has no such column."""
    if header in SOURCE_COLUMNS:
        return F.col(header)
    return F.get(
        "extra_cells", (F.array_position("extra_headers", header) - 1).cast("int")
    )


def check_headers(sheet_df: DataFrame) -> DataFrame:
    """Validate headers and return one row per file with its ``status``, missing and extra columns, and any error."""
    missing = F.array_except(_expected_headers(), "headers")
    status = (
        F.when(F.col("error").isNotNull(), UNREADABLE)
        .when(F.size(missing) > 0, MISSING_COLUMNS)
        .otherwise(OK)
    )
    return sheet_df.where(F.col("sheet_row") == _HEADER_ROW).select(
        "file_id",
        status.alias("status"),
        missing.alias("missing_columns"),
        F.filter("headers", lambda header: ~header.isin(*SOURCE_COLUMNS)).alias(
            "extra_columns"
        ),
        "error",
    )


def extract_invoice_lines(sheet_df: DataFrame) -> DataFrame:
    """Select the eight source columns from every readable file, as strings. Missing columns are null."""
    source_cols = (
        _get_cell_by_header(header).alias(header.lower()) for header in SOURCE_COLUMNS
    )
    return sheet_df.where(F.col("sheet_row") > _HEADER_ROW).select(
        "file_id", "sheet_row", *source_cols
    )


def extract_raw_lines(
    sheet_df: DataFrame,
    existing_mapping: Mapping[str, str] | None = None,
    max_columns: int = xlsx.MAX_SHEET_COLUMNS,
) -> DataFrame:
    """Return the lines of files that have all expected headers, with a column for each header found in any of them.

    Spark column names are case-insensitive, so a colliding header gets a numeric suffix; the original header is
    kept in the column metadata. To preserve an existing table's column names, pass the result of
    ``get_header_column_mapping`` as ``existing_mapping``.

    If there are more than ``max_columns`` distinct headers, the most frequent ones become columns. The remaining
    cells are stored as JSON in ``_other_cells``, and the affected files are logged.
    """
    valid_df = sheet_df.where("complete")
    top_headers = _get_most_common_headers(valid_df, max_columns + 1)
    selected_headers = set(top_headers[:max_columns])
    column_mapping = _assign_column_names(
        [*SOURCE_COLUMNS, *sorted(selected_headers)], existing_mapping or {}
    )
    data_cols = [
        _get_cell_by_header(header).alias(
            name, metadata={"header": header} if header in selected_headers else {}
        )
        for header, name in column_mapping.items()
    ]
    if len(top_headers) > max_columns:
        data_cols.append(_other_cells(valid_df, list(column_mapping)))
    lineage_cols = F.col("file_id").alias(FILE_LINEAGE), F.col("sheet_row").alias(
        ROW_LINEAGE
    )
    return valid_df.where(F.col("sheet_row") > _HEADER_ROW).select(
        *data_cols, *lineage_cols
    )


def _assign_column_names(
    headers: Iterable[str], existing_mapping: Mapping[str, str]
) -> dict[str, str]:
    column_mapping = dict(existing_mapping)
    used_names = {
        name.lower()
        for name in (
            FILE_LINEAGE,
            ROW_LINEAGE,
            OTHER_CELLS,
            "",
            *column_mapping.values(),
        )
    }
    for header in headers:
        if header not in column_mapping:
            candidates = chain([header], (f"{header}_{suffix}" for suffix in count(2)))
            column_mapping[header] = next(
                name for name in candidates if name.lower() not in used_names
            )
            used_names.add(column_mapping[header].lower())
    return column_mapping


def _get_most_common_headers(sheet_df: DataFrame, limit: int) -> list[str]:
    headers_df = (
        sheet_df.where(F.col("sheet_row") == _HEADER_ROW)
        .select(F.explode("headers").alias("header"))
        .dropna()
    )
    sort_cols = F.col("header").isin(*SOURCE_COLUMNS).desc(), F.desc("count"), "header"
    return [
        row.header
        for row in headers_df.groupBy("header").count().orderBy(*sort_cols).take(limit)
    ]


def _other_cells(sheet_df: DataFrame, mapped_headers: list[str]) -> Column:
    extra_cells = F.arrays_zip(
        F.col("extra_headers").alias("headers"), F.col("extra_cells").alias("cells")
    )
    unmapped_cells = F.filter(
        extra_cells, lambda cell: ~cell["headers"].isin(mapped_headers)
    )
    files_df = sheet_df.where(
        F.exists("headers", lambda header: ~header.isin(mapped_headers))
    ).select("file_id")
    for file in files_df.toLocalIterator():
        _log.warning(
            "Workbook %s has rare headers, whose cells are kept in %s",
            file.file_id,
            OTHER_CELLS,
        )
    return F.when(F.size(unmapped_cells) > 0, F.to_json(unmapped_cells)).alias(
        OTHER_CELLS
    )


def get_header_column_mapping(schema: StructType) -> dict[str, str]:
    """Map each workbook header to its column name in a table produced by ``extract_raw_lines``."""
    return {
        field.metadata["header"]: field.name
        for field in schema
        if "header" in field.metadata
    }


def compute_column_completeness(raw_df: DataFrame) -> DataFrame:
    """Return the total and non-null row counts for each workbook header in a raw table."""
    non_null_counts = (
        F.struct(F.lit(header), F.count(f"`{name.replace('`', '``')}`"))
        for header, name in get_header_column_mapping(raw_df.schema).items()
    )
    column_stats = F.array(*non_null_counts).cast(
        "array<struct<column_name string, filled_rows bigint>>"
    )
    counts_df = raw_df.agg(
        F.count("*").alias("row_count"), column_stats.alias("columns")
    )
    return counts_df.select("row_count", F.inline("columns")).select(
        "column_name", "row_count", "filled_rows"
    )
