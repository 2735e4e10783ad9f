from itertools import pairwise

import pytest

import corpus_pipeline
from cartlake.llm.corpus import read_table, checkpoint_to_storage
from tests.llm.support import collect_row_counts, documents, make_edge_case_documents


def run_stages(spark, docs_df, data_dir) -> list:
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(checkpoint_to_storage(stage(spark, results[-1], data_dir)))
    return results


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_handles_edge_cases_and_empty_input(spark, data_dir, empty):
    docs_df = documents(spark, []) if empty else make_edge_case_documents(spark)
    *filtered_dfs, packed_df = run_stages(spark, docs_df, data_dir)
    for input_df, output_df in pairwise(filtered_dfs):
        assert output_df.dtypes == docs_df.dtypes and collect_row_counts(
            output_df
        ) <= collect_row_counts(input_df)
    assert collect_row_counts(
        packed_df.filter("start = 0"), "doc_id"
    ) == collect_row_counts(filtered_dfs[-1], "doc_id")
    assert filtered_dfs[-1].count() == (0 if empty else 10)
