"""Read ARC and WARC web archives, and convert legacy ARC files to WARC with payload deduplication.

All I/O uses Spark's built-in file source and sink, so any file system works and a failed task leaves no partial
archive. Each task holds one archive file, as stored, and one decompressed record at a time. Files are not split;
typical sizes of 100 MB to 1 GB work well, and Spark rejects files larger than 2 GB.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.archive_records import (
    WarcRecord,
    to_revisit_record,
    digest,
    compress_gzip_members,
    read_arc,
    read_warc,
    serialize_warc_record,
)
from tillbook.operators.joins import skew_aware_join
from tillbook.sources.scratch import stage

_BATCH_BYTES = 2**22
_RECORD_SCHEMA = """file string, offset long, record_id string, record_type string, url string, date string,
    refers_to string, payload_digest string, payload_bytes long, problem string, http_headers string"""
_OUTPUT_WARC_FIELDS = (
    "WARC-Record-ID",
    "WARC-Type",
    "WARC-Target-URI",
    "WARC-Date",
    "WARC-Refers-To",
)


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Map each row to zero or more rows, which are returned to Spark in Arrow batches of a few megabytes."""
    schema = StructType.fromDDL(schema_ddl)
    row_type = pa.struct(to_arrow_schema(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for input_row in (row for batch in batches for row in zip(*batch.columns)):
            for output_row in func(*(value.as_py() for value in input_row)):
                buffer.append(output_row)
                buffer_size += sum(
                    len(value) for value in output_row if isinstance(value, bytes | str)
                )
                if buffer_size > _BATCH_BYTES:
                    yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                    buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return df.mapInArrow(map_batches, schema)


def write_gzip_files(members_df: DataFrame, output_dir: str, extension: str) -> None:
    """Write a binary column of ``compress_gzip_members`` output to a new directory, one file per task, in row order.

    Spark's text sink writes raw bytes followed by a line separator. Every value ends in a zero byte, so that byte is
    stripped and used as the separator. The sink's ``.txt`` files are renamed to ``extension`` after the commit.
    """
    member_col = members_df[0]
    members_df.select(
        F.substring(member_col, 1, F.length(member_col) - 1).cast("string")
    ).write.text(output_dir, "none", "\0")
    spark = members_df.sparkSession
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(output_dir).getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    for file_status in fs.listStatus(hadoop_path(output_dir)):
        name = file_status.getPath().getName()
        if name.endswith(".txt") and not fs.rename(
            file_status.getPath(), hadoop_path(output_dir, name[:-4] + extension)
        ):
            raise OSError(f"Could not name {name} in {output_dir} as an archive.")


def _files(spark: SparkSession, input_dir: str, extension: str) -> DataFrame:
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*.{{{extension},{extension}.gz}}", recursiveFileLookup=True
    )
    return reader.load(str(input_dir)).select(F.col("path").alias("file"), "content")


def _parse_archive_files(
    files_df: DataFrame,
    read_records: Callable[[str, bytes], Iterator[WarcRecord]],
    with_payloads: bool,
) -> DataFrame:
    def parse_file(path: str, content: bytes) -> Iterator[tuple]:
        for record in read_records(path, content):
            headers, payload = record.http_parts()
            if record.fields.get("WARC-Type") not in ("response", "resource"):
                payload = None
            declared_digest = record.fields.get("WARC-Payload-Digest")
            digest_and_size = (
                (declared_digest, None)
                if payload is None
                else (digest(payload), len(payload))
            )
            field_values = map(record.fields.get, _OUTPUT_WARC_FIELDS)
            row = (
                path,
                record.offset,
                *field_values,
                *digest_and_size,
                record.problem,
                headers.decode("latin-1"),
            )
            yield (*row, payload) if with_payloads else row

    return flat_map(
        files_df,
        parse_file,
        f"{_RECORD_SCHEMA}, payload binary" if with_payloads else _RECORD_SCHEMA,
    )


def load_warc_records(
    spark: SparkSession, input_dir: str, with_payloads: bool = True
) -> DataFrame:
    """Recursively load the ``.warc`` and ``.warc.gz`` files in a directory, returning one row per record.

    Columns: ``file``, ``offset`` (in the decompressed file), ``record_id``, ``record_type``, ``url``, ``date``,
    ``refers_to``, ``payload_digest``, ``payload_bytes``, ``problem``, ``http_headers`` and ``payload``. Digest and
    size are computed from the payload; revisit records have no payload and use their declared digest. Corruption is
    reported in ``problem``, as a separate row if no record could be parsed. An empty file or directory yields no rows.
    """
    return _parse_archive_files(
        _files(spark, input_dir, "warc"),
        lambda _, content: read_warc(content),
        with_payloads,
    )


def load_arc_records(
    spark: SparkSession, input_dir: str, with_payloads: bool = True
) -> DataFrame:
    """Load ``.arc`` and ``.arc.gz`` files like ``load_warc_records``, with the IDs and types assigned by conversion."""
    return _parse_archive_files(
        _files(spark, input_dir, "arc"),
        lambda path, content: read_arc(content, path),
        with_payloads,
    )


def _find_duplicate_payloads(
    records_df: DataFrame, precedence: Column, min_payload_bytes: int
) -> DataFrame:
    """Find responses that duplicate an earlier response's payload, each with a reference to that ``original``."""
    valid_responses_df = records_df.where(
        (F.col("record_type") == "response") & F.col("problem").isNull()
    )
    sort_key = F.struct(precedence.isNull(), precedence, "file", "offset")
    dedup_keys = ["payload_digest", "payload_bytes"]
    record_ref = F.struct("record_id", "url", "date")
    candidates_df = valid_responses_df.where(
        F.col("payload_bytes") >= min_payload_bytes
    )
    originals_df = candidates_df.groupBy(*dedup_keys).agg(
        F.min_by(record_ref, sort_key).alias("original"), F.count("*").alias("copies")
    )
    joined_df = skew_aware_join(
        candidates_df, originals_df.where("copies > 1"), dedup_keys
    )
    return joined_df.where("record_id != original.record_id").select(
        "file", "offset", "original"
    )


def convert_arc_to_warc(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    precedence: Column | None = None,
    least_revisit_bytes: int = 0,
    compression_level: int = 4,
) -> DataFrame:
    """Convert all ARC files under ``input_dir`` to ``.warc.gz`` files in ``output_dir``, which must not exist yet.

    Each record is written as its own gzip member, with a generated ID, date, type and digests. Version blocks become
    ``warcinfo`` records, HTTP messages ``response``, and anything else ``resource``. Responses with identical payloads
    of at least ``least_revisit_bytes`` are deduplicated: the first keeps its payload and the rest become ``revisit``
    records. They are ordered by ``precedence`` (ascending, nulls last), then by file and offset. ``precedence`` is an
    expression over the ``load_arc_records`` columns and defaults to the date. Truncated records are kept and flagged.

    Returns the conversion log: the ``load_arc_records`` rows without payloads, including every ``problem``.
    The files are read twice so that payloads can be compared by digest instead of being shuffled record by record.
    """
    log_df = stage(load_arc_records(spark, input_dir, with_payloads=False))
    revisits_df = _find_duplicate_payloads(
        log_df, F.col("date") if precedence is None else precedence, least_revisit_bytes
    )
    revisits_by_file_df = revisits_df.groupBy("file").agg(
        F.collect_list(F.struct("offset", "original")).alias("revisits")
    )

    def convert_file(
        path: str, content: bytes, revisits: list[dict] | None
    ) -> Iterator[tuple]:
        originals_by_offset = {
            revisit["offset"]: revisit["original"].values()
            for revisit in revisits or ()
        }
        for record in read_arc(content, path):
            if record.fields:
                record = (
                    to_revisit_record(record, *originals_by_offset[record.offset])
                    if record.offset in originals_by_offset
                    else record
                )
                yield (
                    compress_gzip_members(
                        serialize_warc_record(record), compression_level
                    ),
                )

    files_df = _files(spark, input_dir, "arc").join(
        stage(revisits_by_file_df), "file", "left"
    )
    write_gzip_files(
        flat_map(files_df, convert_file, "member binary"), str(output_dir), ".warc.gz"
    )
    return log_df
