"""Tests for reading generated Excel workbooks. All corrupt files are synthetic."""

import subprocess
import sys
from datetime import datetime

import pytest
from pyspark import cloudpickle

from tests.support import (
    CellXml,
    assert_same_rows,
    create_df,
    collect_rows,
    build_workbook,
)
from tillbook.schema import SOURCE_COLUMNS
from tillbook.sources import queries, workbooks, xlsx

SAMPLE_LINE = ("1", "A", "MUG", "2", "2025-01-01", "3", "4", "Aland")


def parse_workbooks(spark, *contents):
    return workbooks.parse_sheet_rows(
        create_df(spark, enumerate(contents), "file_id bigint, file_bytes binary")
    )


@pytest.mark.parametrize("inline", [False, True])
@pytest.mark.parametrize("from_1904", [False, True])
def test_cells_are_read_as_text(inline, from_1904):
    cases = [
        (" a <&>\r\n\U0001f381 ", " a <&>\r\n\U0001f381 "),
        ("17.0", "17.0"),
        ("", None),
        (None, None),
        (17850.0, "17850"),
        (-0.25, "-0.25"),
        (CellXml("><v>1.5E+3</v>"), "1500"),
        (CellXml("><v>9007199254740993.0</v>"), "9007199254740993"),
        (datetime(2025, 1, 31, 23, 59, 59, 700_000), "2025-02-01 00:00:00"),
        (CellXml('s="3"><v>2.5</v>'), "2.5"),
        (CellXml('s="1"><v>1e300</v>'), "1e300"),
        (CellXml('t="e"><v>#N/A</v>'), None),
        (CellXml('t="b"><v>1</v>'), "TRUE"),
        (CellXml('t="str"><f>A1</f><v>sum</v>'), "sum"),
        (
            CellXml(
                't="inlineStr"><is><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></is>'
            ),
            "rich",
        ),
    ]
    cells, expected = zip(*cases)
    assert xlsx.first_tab(
        build_workbook([cells], inline=inline, from_1904=from_1904)
    ) == {1: list(expected)}


def test_parses_custom_date_formats_and_serials_before_march_1900():
    serials = [CellXml(f's="2"><v>{serial}</v>') for serial in (1, 61, 45712.5)]
    expected = ["1900-01-01 00:00:00", "1900-03-01 00:00:00", "2025-02-24 12:00:00"]
    assert xlsx.first_tab(build_workbook([serials]))[1] == expected


def test_parser_runs_on_executors_without_library_installed(tmp_path):
    pickled_task = cloudpickle.dumps((xlsx.first_tab, build_workbook([("a", 1.5)])))
    worker_script = "import pickle, sys; unpack, content = pickle.load(sys.stdin.buffer); print(unpack(content))"
    stdout = subprocess.check_output(
        [sys.executable, "-I", "-c", worker_script], input=pickled_task, cwd=tmp_path
    )
    assert stdout.decode().strip() == "{1: ['a', '1.5']}"


def test_maps_columns_by_header_and_preserves_row_numbers(spark):
    padded_headers = [f" {name}\n" for name in reversed(SOURCE_COLUMNS)]
    reordered_sheet = [
        ("Channel", *padded_headers, "Country"),
        ("web", *reversed(SAMPLE_LINE), "x"),
    ]
    sparse_sheet = [SOURCE_COLUMNS, (), ("",), SAMPLE_LINE, (*[None] * 9, "note")]
    wrong_case_sheet = [(*SOURCE_COLUMNS[:7], "country"), SAMPLE_LINE]
    files = (
        build_workbook(reordered_sheet),
        build_workbook(sparse_sheet, [SOURCE_COLUMNS, SAMPLE_LINE]),
        build_workbook(wrong_case_sheet),
        build_workbook(sparse_sheet)[:-30],
    )
    expected = [
        (0, 2, *SAMPLE_LINE),
        (1, 4, *SAMPLE_LINE),
        (1, 5, *[None] * 8),
        (2, 2, *SAMPLE_LINE[:7], None),
    ]
    assert_same_rows(
        workbooks.extract_invoice_lines(parse_workbooks(spark, *files)), expected
    )


def test_reads_all_rows_of_large_workbook(spark):
    lines = [(str(invoice_no), *SAMPLE_LINE[1:]) for invoice_no in range(12_000)]
    lines_df = workbooks.extract_invoice_lines(
        parse_workbooks(spark, build_workbook([SOURCE_COLUMNS, *lines]))
    )
    assert_same_rows(lines_df.drop("file_id", "sheet_row"), lines)


def test_reports_status_per_file_and_logs_invalid_files(spark, caplog):
    corrupt_last_row_file = build_workbook(
        [SOURCE_COLUMNS, *[SAMPLE_LINE] * 2000, ("last",)], inline=True
    ).replace(b"last", b"lost")
    files = [
        build_workbook([("Note", None, *SOURCE_COLUMNS, " Note")]),
        build_workbook([("invoiceno", *SOURCE_COLUMNS[1:7]), SAMPLE_LINE]),
        build_workbook([(), SOURCE_COLUMNS]),
        b"",
        corrupt_last_row_file,
    ]
    sheet_rows_df = parse_workbooks(spark, *files)
    expected = [
        (0, "ok", [], ["Note", "Note"]),
        (1, "missing_columns", ["InvoiceNo", "Country"], ["invoiceno"]),
        (2, "missing_columns", list(SOURCE_COLUMNS), []),
        (3, "unreadable", None, None),
        (4, "unreadable", None, None),
    ]
    assert_same_rows(workbooks.check_headers(sheet_rows_df).drop("error"), expected)
    assert (
        workbooks.extract_invoice_lines(sheet_rows_df).filter("file_id > 2").isEmpty()
    )

    workbooks.log_invalid_files(sheet_rows_df)
    assert "Workbook 1 lacks InvoiceNo, Country" in caplog.text
    assert "Workbook 4 is unreadable" in caplog.text


def test_raw_table_preserves_headers_with_special_characters_or_name_collisions(
    spark, warehouse
):
    edge_case_headers = ("country", "a.b `c`", "_file_id", "Größe, cm")
    files = [
        build_workbook(
            [
                (*SOURCE_COLUMNS, *edge_case_headers),
                (*SAMPLE_LINE, "1", " ", None, ""),
                (*SAMPLE_LINE, "1", None, "x", "y"),
            ]
        ),
        build_workbook([(*SOURCE_COLUMNS, "COUNTRY"), (*SAMPLE_LINE[:7], None, "z")]),
        build_workbook([("Ignored",), ("x",)]),
    ]
    with warehouse.update() as tables:
        tables.replace(
            "raw", workbooks.extract_raw_lines(parse_workbooks(spark, *files))
        )
    non_null_counts = (
        dict.fromkeys(SOURCE_COLUMNS, 3)
        | {"Country": 2, "COUNTRY": 1}
        | dict(zip(edge_case_headers, (2, 1, 1, 1)))
    )
    expected = [(header, 3, count) for header, count in non_null_counts.items()]
    assert_same_rows(
        workbooks.compute_column_completeness(warehouse.current().read("raw")), expected
    )


def test_sample_dataset_yields_lines_only_from_readable_workbooks(spark, datasets):
    dataset_dir = str(datasets / "sf0.01")
    status_by_file = dict(
        collect_rows(
            queries.check_workbook_headers(spark, dataset_dir).select(
                "file_id", "status"
            )
        )
    )
    line_keys = collect_rows(
        queries.read_workbooks(spark, dataset_dir).select("file_id", "sheet_row")
    )
    assert len(set(line_keys)) == len(line_keys) > 0
    assert "unreadable" not in {status_by_file[file_id] for file_id, _ in line_keys}


def test_logs_every_invalid_file_and_writes_full_validation_report(spark, caplog):
    files_df = create_df(
        spark,
        enumerate([b"made up for the test: not a workbook"] * 25),
        "file_id long, file_bytes binary",
    )
    workbooks.load_workbooks(files_df)
    assert all(
        f"Workbook {file_id} is unreadable" in caplog.text for file_id in range(25)
    )
    report_df = spark.read.parquet(
        caplog.messages[-1].removeprefix("25 workbooks have a problem; see ")
    )
    assert report_df.filter("status = 'unreadable'").count() == 25


def test_columns_over_limit_go_to_overflow_column_and_file_is_logged(spark, caplog):
    standard_file = build_workbook(
        [(*SOURCE_COLUMNS, "Channel"), (*SAMPLE_LINE, "web")]
    )
    wide_file = build_workbook(
        [(*SOURCE_COLUMNS, "Channel", "Aside"), (*SAMPLE_LINE, "shop", "kept")]
    )
    raw_df = workbooks.extract_raw_lines(
        parse_workbooks(spark, standard_file, wide_file), max_columns=9
    )
    expected = [("web", None), ("shop", '[{"headers":"Aside","cells":"kept"}]')]
    assert_same_rows(raw_df.select("Channel", workbooks.OTHER_CELLS), expected)
    assert (
        "Workbook 1 has rare headers" in caplog.text and "Workbook 0" not in caplog.text
    )
