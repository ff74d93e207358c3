"""Duplicate rows are counted exactly, and rows per task stay bounded as the table grows."""

import pytest

from tests.support import effort, fact, make_sale
from tillbook.operators import quality, spreading


@pytest.mark.parametrize("copies", [2, 20_000])
def test_duplicates_are_counted_with_bounded_rows_per_task(spark, monkeypatch, copies):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 1000)
    fact_df = fact(
        spark,
        [
            *(make_sale(invoice=str(i)) for i in range(20_000)),
            *[make_sale(country=None)] * copies,
        ],
    )
    with effort(spark) as job_metrics:
        results = quality.fact_data_tests(fact_df).collect()
    failures = {row.test_name: row.failed_rows for row in results if not row.passed}
    assert failures == {"country_present": copies, "no_repeats": copies - 1}
    assert 0 < job_metrics.task_rows < 1500
