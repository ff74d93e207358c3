import csv
import re
from pathlib import Path

import pytest

from tests import samples
from tests.support import collect_rows, build_workbook
from tillbook.cli import main
from tillbook.schema import SOURCE_COLUMNS


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, expected_exit_code=0):
        assert main(list(map(str, args)), spark) == expected_exit_code
        return "".join(capsys.readouterr())

    return run_command


def test_workbook_ingestion_report_and_sql_end_to_end(spark, run, tmp_path):
    input_dir = tmp_path / "inbox"
    warehouse_dir = tmp_path / "warehouse"
    input_dir.mkdir()
    (input_dir / "lines.xlsx").write_bytes(
        build_workbook([SOURCE_COLUMNS, *samples.SMALL_EXPORT])
    )

    assert "Build it first" in run("report", warehouse_dir, expected_exit_code=1)
    assert "22 raw rows and 10 clean rows" in run("setup", input_dir, warehouse_dir)
    filter_args = [
        "--start",
        "2011-02",
        "--end",
        "2011-03",
        "--countries",
        "Germany",
        "France",
    ]
    assert "£32.50" in run("report", warehouse_dir, *filter_args)

    (input_dir / "more.xlsx").write_bytes(
        build_workbook([SOURCE_COLUMNS, *samples.REJECTED_LINES])
    )
    run("follow-workbooks", input_dir, warehouse_dir)
    run("quarantine", warehouse_dir)
    run(
        "sql",
        warehouse_dir,
        "SELECT count(*) AS lines FROM rejected_lines",
        "--output",
        tmp_path / "answer",
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "answer"))) == [(24,)]


def test_csv_build_and_daily_updates_end_to_end(run, tmp_path):
    dataset_dir = samples.write_edge_case_dataset(tmp_path)
    warehouse_dir = tmp_path / "warehouse"
    with open(tmp_path / "export.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([SOURCE_COLUMNS, *samples.SMALL_EXPORT])

    assert "10 clean rows" in run(
        "build",
        tmp_path / "export.csv",
        warehouse_dir,
        "--format",
        "csv",
        "--multiline",
    )
    assert "2025-04" in run(
        "append-feed",
        dataset_dir / "invoice_feed.parquet",
        warehouse_dir,
        "--since",
        "2025-03-01",
    )
    assert "2020-05" in run(
        "merge-corrections", dataset_dir / "invoice_corrections.parquet", warehouse_dir
    )
    assert "Months summarised: 2011-01" in run("summarise", warehouse_dir)
    assert "fct_transactions/write=" in run("compact", warehouse_dir)
    assert "2025-04" in run(
        "load-mart",
        dataset_dir / "invoice_feed.parquet",
        warehouse_dir,
        tmp_path / "mart",
    )
    run(
        "export-reports",
        warehouse_dir,
        dataset_dir / "report_filters.parquet",
        tmp_path / "reports",
    )
    run("share", warehouse_dir, "shared_by_command")
    assert "2011-01-31" in run(
        "sql", warehouse_dir, "SELECT * FROM shared_by_command.revenue_summary"
    )
    assert "raw_rows" in run("query", "cleaning_row_counts", dataset_dir)
