import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from cartlake.llm import minhash
from cartlake.llm.buckets import link_bucket_members
from cartlake.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    make_edge_case_documents,
    generate_text,
    compute_component_ids,
)
from tests.support import FORCE_SHUFFLE_CONF, settings


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().encode().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def jaccard(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def expected_clusters(rows) -> Counter:
    doc_ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingles(text) for _, text in rows]
    return Counter(
        zip(
            doc_ids,
            compute_component_ids(
                doc_ids, lambda a, b: jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
            ),
        )
    )


def test_signatures_estimate_jaccard_similarity(spark):
    pairs = [
        (
            generate_text(1, 1000),
            f"{generate_text(1, n_shared)} {generate_text(2, 1000 - n_shared)}",
        )
        for n_shared in range(0, 1001, 100)
    ]
    pairs_df = create_local_dataframe(
        spark,
        [*pairs, (None, ""), ("A  b", "a b"), ("a b", "b a")],
        "a string, b string",
    )
    signatures_df = pairs_df.select(
        "*",
        minhash.compute_signature("a").alias("left"),
        minhash.compute_signature("b").alias("right"),
    )
    for a, b, estimate in signatures_df.select(
        "a", "b", minhash.estimate_similarity("left", "right")
    ).collect():
        exact = jaccard(shingles(a), shingles(b))
        assert estimate == pytest.approx(exact, abs=0.12 if 0 < exact < 1 else 0)


def test_corpus_clusters_match_brute_force(spark, corpus):
    assert collect_row_counts(
        minhash.near_duplicate_classes(documents(spark, corpus))
    ) == expected_clusters(corpus)


def test_large_buckets_of_near_threshold_texts_match_brute_force(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(100, 300):
        words = generate_text(50, 120).split()
        for index in rng.sample(range(0, 120, 4), 3):
            words[index] = f"edit{rng.randrange(2)}"
        rows.append((doc_id, " ".join(words)))
    expected = expected_clusters([*EDGE_CASE_ROWS, *rows])
    assert 30 < len({cluster_id for _, cluster_id in expected}) < 180
    assert (
        collect_row_counts(
            minhash.near_duplicate_classes(
                make_edge_case_documents(spark, rows), block_size=16
            )
        )
        == expected
    )


def test_handles_empty_input(spark):
    assert minhash.near_duplicate_classes(documents(spark, [])).count() == 0


def test_large_bucket_is_split_into_bounded_tiles_covering_all_candidate_pairs(spark):
    rows = [(1, node, node >= 40) for node in range(100)] + [
        (2, 200, False),
        (2, 201, False),
        (3, 300, False),
    ]

    def generate_all_pairs(table, offsets):
        assert np.diff(offsets).max(initial=0) < 40
        nodes = table["node"].to_pylist()
        pairs = [
            pair
            for start, end in pairwise(offsets)
            for pair in combinations(sorted(nodes[start:end]), 2)
        ]
        yield tuple(np.array(pairs, np.int64).reshape(-1, 2).T)

    with settings(
        spark,
        FORCE_SHUFFLE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"},
    ):
        compared_pairs = collect_row_counts(
            link_bucket_members(
                create_local_dataframe(
                    spark, rows, "bucket long, node long, settled boolean"
                ),
                generate_all_pairs,
                10,
            )
        )
    assert {pair for pair in compared_pairs if not 40 <= pair[0] < 100} == {
        (200, 201),
        *(pair for pair in combinations(range(100), 2) if pair[0] < 40),
    }
