import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import xxhash64

from cartlake.llm import golay, queries, simhash
from cartlake.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    make_edge_case_documents,
    generate_text,
    compute_component_ids,
)
from tests.support import evaluate_expression, get_executed_plan


def compute_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, bool(words)))
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
            for start in starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def expected_clusters(rows) -> list[tuple]:
    doc_ids = [doc_id for doc_id, _ in rows]
    fingerprints = [compute_simhash(text) for _, text in rows]
    return list(
        zip(
            doc_ids,
            fingerprints,
            compute_component_ids(
                doc_ids,
                lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2,
            ),
        )
    )


def to_signed_int64(values) -> np.ndarray:
    return np.array(list(values), np.uint64).view(np.int64)


def get_blocking_key_sets(fingerprints, max_distance: int) -> list[set]:
    keys, offsets = golay.compute_fuzzy_keys(
        to_signed_int64(fingerprints), max_distance
    )
    return [set(row_keys.tolist()) for row_keys in np.split(keys, offsets[1:-1])]


def test_fingerprints_within_hamming_distance_two_share_blocking_key():
    rng = random.Random(0)
    masks = [1 << a | 1 << b for a in range(64) for b in range(a + 1)]
    for fingerprint in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))):
        original_keys, *perturbed_key_sets = get_blocking_key_sets(
            [fingerprint, *(fingerprint ^ mask for mask in masks)], 2
        )
        assert len(original_keys) <= 18 and all(
            original_keys & keys for keys in perturbed_key_sets
        )


def test_fingerprints_at_hamming_distance_five_share_blocking_key():
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(5_000)]
    perturbed = [
        fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), 5))
        for fingerprint in fingerprints
    ]
    assert all(
        original_keys & perturbed_keys
        for original_keys, perturbed_keys in zip(
            get_blocking_key_sets(fingerprints, 5), get_blocking_key_sets(perturbed, 5)
        )
    )


@pytest.mark.parametrize("distance", [2, 4])
def test_dense_cluster_edges_match_brute_force(spark, distance):
    rng = random.Random(2)
    fingerprints = {
        2**63 - 77
        ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randrange(5)))
        for _ in range(200)
    }
    fingerprints_df = create_local_dataframe(
        spark,
        [(value,) for value in [*to_signed_int64(fingerprints).tolist(), None]],
        "fingerprint long",
    )
    edges = (
        simhash.link_fingerprints(fingerprints_df, distance, block_size=20)
        .distinct()
        .collect()
    )
    expected_edges = {
        frozenset((a, b))
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    }
    assert {
        frozenset(node % 2**64 for node in edge) for edge in edges
    } == expected_edges


def test_corpus_clusters_match_brute_force(spark, data_dir, corpus):
    expected = Counter(
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in expected_clusters(corpus)
    )
    assert collect_row_counts(queries.simhash_groups(spark, data_dir)) == expected


def test_edge_cases_match_brute_force_and_deduplicate_to_one_row_per_cluster(spark):
    extra_rows = [(100 + n, generate_text(3, 3_000 + 6 * n)) for n in range(40)]
    docs_df = make_edge_case_documents(spark, extra_rows)
    expected = expected_clusters([*EDGE_CASE_ROWS, *extra_rows])
    actual = simhash.find_simhash_components(docs_df).collect()
    assert Counter(
        (doc_id, fingerprint % 2**64, cluster_id)
        for doc_id, fingerprint, cluster_id in actual
    ) == Counter(expected)

    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and collect_row_counts(
        deduplicated_df
    ) <= collect_row_counts(docs_df)
    assert get_executed_plan(deduplicated_df).count("Exchange hashpartitioning") == 2
    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, cluster_id in expected
        if doc_id == cluster_id
    }
    assert Counter(
        (row.doc_id, compute_simhash(row.text)) for row in deduplicated_df.collect()
    ) == Counter(representatives)


def test_single_shingle_fingerprint_equals_its_hash_and_tied_bits_are_zero(spark):
    hashes = evaluate_expression(spark, xxhash64("value"), ["a É", "a b c", "b c d"])
    docs_df = documents(spark, [(1, " A\x0bÉ "), (2, "a\r\nB\tc"), (3, "a b c d")])
    assert dict(
        simhash.find_simhash_components(docs_df)
        .select("doc_id", "fingerprint")
        .collect()
    ) == {
        1: hashes["a É"],
        2: hashes["a b c"],
        3: hashes["a b c"] & hashes["b c d"],
    }
    with pytest.raises(ValueError, match="shingle"):
        simhash.find_simhash_components(docs_df, shingle_words=0)


def test_handles_empty_input(spark):
    assert simhash.find_simhash_components(documents(spark, [])).count() == 0
