"""Predefined queries over delivered workbooks. Each takes a Spark session and a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources import workbooks
from tillbook.sources.dataset import read_deliveries


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read invoice lines from all readable workbooks into one schema, logging unreadable files and missing columns."""
    return workbooks.extract_invoice_lines(
        workbooks.load_workbooks(read_deliveries(spark, data_dir))
    )


def check_workbook_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each workbook can be opened and has the expected columns."""
    return workbooks.check_headers(
        workbooks.parse_sheet_rows(read_deliveries(spark, data_dir))
    ).drop("error")
