import pytest

from cartlake.llm import queries, queries_sql
from tests.support import assert_same_rows, run_sql

REFERENCE_SQL = {
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.deduplicated_passages: queries_sql.DEDUPLICATED_PASSAGES,
}


@pytest.mark.parametrize("report", REFERENCE_SQL)
def test_report_matches_reference_sql(spark, small_data_dir, report):
    assert_same_rows(
        report(spark, small_data_dir), run_sql(REFERENCE_SQL[report], small_data_dir)
    )
