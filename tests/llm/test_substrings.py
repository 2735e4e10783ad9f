import random
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm import queries, substrings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    make_edge_case_documents,
    generate_text,
)


def split(text: str | None) -> tuple[bytes, ...]:
    return tuple((text or "").encode().split())


def expected_deduplication(rows, window_size: int = 50):
    def iter_ngrams(words):
        return (
            b" ".join(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        )

    min_doc_id_by_ngram = {}
    for doc_id, words in sorted(
        (doc_id, split(text)) for doc_id, text in rows if doc_id is not None
    ):
        for ngram in iter_ngrams(words):
            min_doc_id_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words, removed_positions = split(text), set()
        for start, ngram in enumerate(iter_ngrams(words)):
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id:
                removed_positions.update(range(start, start + window_size))
        yield doc_id, len(removed_positions), tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )


def collect_dedup_results(deduplicated_df) -> Counter:
    return Counter(
        (row.doc_id, row.n_removed, split(row.text))
        for row in deduplicated_df.collect()
    )


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("abc", max_size=40), st.text("ab", max_size=40), st.integers(2, 7))
def test_greedy_factors_are_maximal_and_all_matching_windows_are_found(
    target, reference, window_size
):
    for start, end in substrings.factorize_greedily(target, reference):
        assert end == start + 1 or target[start:end] in reference
        assert end == len(target) or target[start : end + 1] not in reference
    expected = {
        i
        for i in range(len(target) - window_size + 1)
        if target[i : i + window_size] in reference
    }
    assert substrings.find_matching_windows(target, reference, window_size) == expected


def test_corpus_deduplication_matches_brute_force(spark, data_dir, corpus):
    assert collect_row_counts(
        queries.deduplicated_passages(spark, data_dir)
    ) == Counter(
        (
            doc_id,
            n_removed + len(remaining_words),
            n_removed,
            sha256(b" ".join(remaining_words)).hexdigest(),
        )
        for doc_id, n_removed, remaining_words in expected_deduplication(corpus)
    )


@pytest.mark.parametrize(
    ("window", "block_windows", "vocabulary"), [(12, 7, 2), (7, 40, 4), (2, 3, 60)]
)
def test_texts_with_many_partial_duplicates_match_brute_force(
    spark, window, block_windows, vocabulary
):
    rng = random.Random(window)
    rows = [
        (rng.randrange(60), generate_text(seed, rng.randrange(150), vocabulary))
        for seed in range(80)
    ]
    deduplicated_df = substrings.remove_duplicate_spans(
        documents(spark, rows), window, block_windows
    )
    assert collect_dedup_results(deduplicated_df) == Counter(
        expected_deduplication(rows, window)
    )


def test_edge_cases_match_brute_force_and_preserve_columns_and_whitespace(spark):
    passage = generate_text(11, 50).replace(" ", "\t\n")
    extra_rows = [
        (20, f" Before,\n\n{passage}  after.\n"),
        (21, generate_text(11, 49)),
        (22, "ha " * 900),
        (23, "ha " * 50),
    ]
    deduplicated_df = substrings.remove_duplicate_spans(
        make_edge_case_documents(spark, extra_rows)
    ).checkpoint()
    assert deduplicated_df.columns == [
        *make_edge_case_documents(spark).columns,
        "removed_spans",
    ]
    assert collect_dedup_results(deduplicated_df) == Counter(
        expected_deduplication([*EDGE_CASE_ROWS, *extra_rows])
    )
    assert set(
        collect_row_counts(
            deduplicated_df.filter("doc_id IN (1, 20)"), "text", "removed_spans"
        )
    ) == {
        (None, ()),
        (" Before,\n\nafter.\n", ((1, 51),)),
    }


def test_handles_empty_input(spark):
    assert substrings.remove_duplicate_spans(documents(spark, [])).collect() == []
