import re
from collections import Counter
from hashlib import sha256

import pytest

from cartlake.llm import decontamination, queries
from cartlake.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import get_executed_plan, read_parquet_rows

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = generate_text(100, 20)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, QUESTION),
    (2, "two, words!"),
    (3, None),
    (4, "?!"),
    (None, generate_text(10, 15)),
]


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def expected_overlap(rows, benchmark_items):
    ngram_index = {}
    for item_id, text in benchmark_items:
        for start in range(max(len(tokens := tokenize(text)) - 12, bool(tokens))):
            ngram_index.setdefault(tokens[start : start + 13], set()).add(item_id)
    for doc_id, text in rows:
        tokens = tokenize(text)
        matched_positions = set()
        item_ids = set()
        for n in set(map(len, ngram_index)):
            for start in range(len(tokens) - n + 1):
                if tokens[start : start + n] in ngram_index:
                    matched_positions = matched_positions | set(range(start, start + n))
                    item_ids = item_ids | ngram_index[tokens[start : start + n]]
        yield doc_id, len(tokens), len(matched_positions), tuple(
            sorted(item_ids - {None})
        ), bool(matched_positions) and 20 * len(matched_positions) >= len(tokens)


def test_corpus_overlap_matches_brute_force(spark, data_dir, corpus):
    benchmark_items = [
        (row["item_id"], row["text"])
        for row in read_parquet_rows(data_dir, "benchmark")
    ]
    expected = Counter(
        (
            *doc_stats,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            is_contaminated,
        )
        for *doc_stats, item_ids, is_contaminated in expected_overlap(
            corpus, benchmark_items
        )
    )
    assert any(row[-1] for row in expected)
    assert collect_row_counts(queries.benchmark_overlap(spark, data_dir)) == expected


@pytest.mark.parametrize("broadcast_bytes", [2**20, 3_000])
def test_edge_cases_and_short_items_match_brute_force_in_single_or_multiple_scans(
    spark, broadcast_bytes
):
    extra_rows = [
        (100 + n, f"{generate_text(n, n)} {QUESTION.upper()}; {generate_text(n, 130)}")
        for n in range(235, 262)
    ]
    extra_rows += [
        (30, " ".join(QUESTION.split()[:12])),
        (8, QUESTION),
        (31, "two words two"),
        (31, "two words two"),
    ]
    contamination_df = decontamination.find_contamination(
        make_edge_case_documents(spark, extra_rows),
        create_local_dataframe(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
        broadcast_bytes=broadcast_bytes,
    )
    assert collect_row_counts(contamination_df.drop("spans")) == Counter(
        expected_overlap([*EDGE_CASE_ROWS, *extra_rows], BENCHMARK_ITEMS)
    )


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    rows = [
        (code_point, f"{chr(code_point)}TWO{chr(code_point) * 2}words{chr(code_point)}")
        for code_point in (*range(256), 0x2028, 0x1F600)
    ]
    contamination_df = decontamination.find_contamination(
        documents(spark, rows),
        create_local_dataframe(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
    )
    assert collect_row_counts(contamination_df.drop("spans")) == Counter(
        expected_overlap(rows, BENCHMARK_ITEMS)
    )


def test_removes_contaminated_spans_or_documents(spark):
    benchmark_df = create_local_dataframe(spark, BENCHMARK_ITEMS[:1], BENCHMARK_SCHEMA)
    long_text = generate_text(5, 400)
    docs_df = make_edge_case_documents(
        spark,
        [
            (8, f"  Look: {QUESTION}. Done,\n{QUESTION} {QUESTION}"),
            (21, f"{QUESTION} {long_text}"),
        ],
    )
    expected_cleaned_df = make_edge_case_documents(
        spark, [(8, "  Look: Done,\n"), (21, long_text)]
    )
    assert collect_row_counts(
        decontamination.remove_benchmark_spans(docs_df, benchmark_df).drop("n_chars")
    ) == collect_row_counts(expected_cleaned_df.drop("n_chars"))
    expected_filtered_df = make_edge_case_documents(
        spark, [(21, f"{QUESTION} {long_text}")]
    )
    assert collect_row_counts(
        decontamination.drop_contaminated(docs_df, benchmark_df)
    ) == collect_row_counts(expected_filtered_df)


def test_handles_empty_documents_or_benchmark(spark):
    docs_df = documents(spark, [(1, QUESTION)])
    benchmark_df = create_local_dataframe(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    assert (
        decontamination.find_contamination(docs_df.limit(0), benchmark_df).count() == 0
    )
    assert list(
        collect_row_counts(
            decontamination.find_contamination(docs_df, benchmark_df.limit(0))
        )
    ) == [(1, 20, 0, (), (), False)]


def test_scan_uses_broadcast_joins_without_python_udfs(spark, data_dir):
    windows_df = decontamination.build_benchmark_windows(
        create_local_dataframe(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    )
    plan = get_executed_plan(
        decontamination._scan(
            spark.read.parquet(f"{data_dir}/documents.parquet"), windows_df, 13, 2
        )
    )
    assert plan.count("BroadcastHashJoin") == 2 and not re.search(
        "Python|Arrow|SortMergeJoin", plan
    )
