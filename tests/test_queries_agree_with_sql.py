"""Test that each query with a SQL equivalent returns the same rows on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import samples
from tests.support import assert_matches_sql
from tillbook import sql
from tillbook.catalog import QUERIES
from tillbook.plans.sales_report import NoSalesError

QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.STATEMENT_NAMES]
EXPECTED_ERROR_CASES = [("filtered_report", "empty"), ("export_saved_reports", "empty")]
CASES = [
    (name, dataset)
    for name in QUERIES_WITH_SQL
    for dataset in ("sample", "odd", "empty")
    if (name, dataset) not in EXPECTED_ERROR_CASES
]


@pytest.fixture(scope="module")
def folders(datasets, tmp_path_factory):
    return {
        "sample": datasets / "sf0.001",
        "odd": samples.write_edge_case_dataset(tmp_path_factory.mktemp("odd")),
        "empty": samples.write_dataset(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def comparisons(request, spark, folders):
    """Yield a future per selected case, run concurrently in separate sessions since one case leaves most cores idle."""

    def compare_with_sql(name, dataset):
        result_df = QUERIES[name](spark.newSession(), str(folders[dataset]))
        assert_matches_sql(result_df, sql.statement(name), folders[dataset])

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {case: pool.submit(compare_with_sql, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_queries_without_sql_return_no_rows_on_empty_input(spark, folders, name):
    assert QUERIES[name](spark, str(folders["empty"])).collect() == []


@pytest.mark.parametrize(("name", "data"), EXPECTED_ERROR_CASES)
def test_report_raises_no_sales_error_on_empty_input(spark, folders, name, data):
    with pytest.raises(NoSalesError, match="has no lines"):
        QUERIES[name](spark, str(folders[data]))
