"""Readers for input tables, each stored as a ``<table>.parquet`` file or directory in the dataset directory.

Explicit schemas avoid schema inference, so opening a table does not trigger a Spark job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillbook import schema

FEED_TABLE = "invoice_feed"
DELIVERY_TABLE = "invoice_workbooks"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def _read_table(
    spark: SparkSession, data_dir: str, table: str, table_schema: StructType
) -> DataFrame:
    return spark.read.schema(table_schema).parquet(table_path(data_dir, table))


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader that limits each micro-batch to about 1 GiB per core."""
    return spark.readStream.option(
        "maxBytesPerTrigger", spark.sparkContext.defaultParallelism * 2**30
    )


def _read_table_stream(
    spark: SparkSession, data_dir: str, table: str, table_schema: StructType
) -> DataFrame:
    # The file stream source rejects a single-file path, but accepts a glob that matches a file or directory.
    return (
        file_stream_reader(spark)
        .schema(table_schema)
        .parquet(table_path(data_dir, f"{{{table}}}"))
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition an input with too few partitions across all cores, ahead of expensive per-row work.

    A large input already has more partitions than cores and is returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned fact rows from previous years."""
    return _read_table(spark, data_dir, "transaction_history", schema.FACT_SCHEMA)


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current source system export, with all columns as strings."""
    return ensure_min_partitions(
        _read_table(spark, data_dir, "raw_invoice_lines", schema.EXPORT_SCHEMA)
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the point-of-sale feed. Rows are typed but not cleaned, and may include duplicates."""
    return _read_table(spark, data_dir, FEED_TABLE, schema.FEED_SCHEMA)


def read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table_stream(spark, data_dir, FEED_TABLE, schema.FEED_SCHEMA)


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read restated invoices, with an ``issued_at`` timestamp for each version."""
    return _read_table(spark, data_dir, "invoice_corrections", schema.CORRECTION_SCHEMA)


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read delivered workbook files, one per row."""
    return ensure_min_partitions(
        _read_table(spark, data_dir, DELIVERY_TABLE, schema.DELIVERY_SCHEMA)
    )


def read_delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table_stream(spark, data_dir, DELIVERY_TABLE, schema.DELIVERY_SCHEMA)


def selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the report's saved month and country filters."""
    return _read_table(spark, data_dir, "report_filters", schema.SELECTION_SCHEMA)
