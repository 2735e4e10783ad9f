import random
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartlake.llm import packing, queries
from cartlake.llm.encoding import ByteLevelEncoder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_records

TOKENIZER_FILE = queries.get_tokenizer_path(queries.PACKING_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)


def serialize_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def expected_chunks(rows, max_length: int):
    for doc_id, text in rows:
        token_ids = [
            *REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids,
            0,
        ]
        for start in range(0, len(token_ids), max_length):
            yield doc_id, start, len(token_ids), serialize_token_ids(
                token_ids[start : start + max_length]
            )


def sequence_lengths(chunks: list[dict]) -> list[int]:
    """Return the length of each sequence, asserting that sequence IDs and chunk offsets are contiguous."""
    lengths_by_sequence = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == lengths_by_sequence[chunk["sequence_id"]]
        lengths_by_sequence[chunk["sequence_id"]] += chunk["length"]
    assert sorted(lengths_by_sequence) == list(range(len(lengths_by_sequence)))
    return list(lengths_by_sequence.values())


def test_token_ids_match_reference_tokenizer_on_edge_cases():
    fragments = [
        *" \t\n\r.,!?'aZ9é日😀\u00a0\u2003\u0085\x00",
        "  ",
        "'s",
        "'ll",
        "word",
        "<|endoftext|>",
        "<|end",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(5_000)]
    texts[0] = ""
    encoded = ByteLevelEncoder(Path(TOKENIZER_FILE).read_text("utf-8")).encode(
        [pa.array([""]), pa.array(texts[1:])]
    )
    expected = [
        serialize_token_ids(encoding.ids)
        for encoding in REFERENCE_TOKENIZER.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert pa.chunked_array(encoded).to_pylist() == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelEncoder(
            Path(queries.get_tokenizer_path(queries.COUNTING_TOKENIZER)).read_text(
                "utf-8"
            )
        )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_packing_matches_sequential_packing(histogram):
    pack_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if pack_lengths and min(pack_lengths) + length <= 24:
            pack_lengths[pack_lengths.index(min(pack_lengths))] += length
        else:
            pack_lengths.append(length)
    patterns = packing.shortest_pack_first(histogram, 24)
    assert sorted(
        sum(lengths) for lengths, count in patterns for _ in range(count)
    ) == sorted(pack_lengths)
    assert (
        Counter(length for lengths, count in patterns for length in lengths * count)
        == histogram
    )


def test_packing_plan_size_is_bounded_for_large_chunk_counts():
    assert (
        len(
            packing.shortest_pack_first({n: 10**9 + n**3 for n in range(1, 1025)}, 1024)
        )
        <= 3 * 1024
    )


def test_packs_every_corpus_token_once_with_low_padding(spark, data_dir, corpus):
    chunks = collect_records(queries.packed_pieces(spark, data_dir))
    actual = Counter(
        (c["doc_id"], c["start"], c["doc_tokens"], c["length"], c["ids_crc32"])
        for c in chunks
    )
    assert actual == Counter(
        (*metadata, len(token_bytes) // 4, zlib.crc32(token_bytes))
        for *metadata, token_bytes in expected_chunks(corpus, 1024)
    )
    lengths = sequence_lengths(chunks)
    assert max(lengths) <= 1024 and sum(lengths) / len(lengths) > 0.98 * 1024


def test_edge_cases_round_trip_through_assembled_sequences(spark):
    packed_df = packing.pack_pieces(
        packing.split_into_pieces(make_edge_case_documents(spark), TOKENIZER_FILE, 100),
        100,
    ).checkpoint()
    sequences = {
        row["sequence_id"]: row
        for row in collect_records(packing.assemble_sequences(packed_df, 100, pad_id=7))
    }
    assert max(sequence_lengths(collect_records(packed_df))) <= 100
    assert Counter(expected_chunks(EDGE_CASE_ROWS, 100)) == Counter(
        (
            c.doc_id,
            c.start,
            c.doc_tokens,
            sequences[c.sequence_id]["token_ids"][4 * c.offset :][: 4 * c.length],
        )
        for c in packed_df.collect()
    )
    for row in sequences.values():
        pad_length = 0 if row["n_tokens"].bit_count() == 1 else 100 - row["n_tokens"]
        assert row["token_ids"][4 * row["n_tokens"] :] == serialize_token_ids(
            [7] * pad_length
        )


def test_packing_is_independent_of_partitioning(spark):
    chunks_df = packing.split_into_pieces(
        documents(spark, [(n, generate_text(n % 9, n % 9)) for n in range(200)]),
        TOKENIZER_FILE,
        32,
    )
    assert collect_row_counts(packing.pack_pieces(chunks_df, 32)) == collect_row_counts(
        packing.pack_pieces(chunks_df.repartition(7), 32)
    )


def test_handles_empty_input_and_rejects_oversized_chunks(spark):
    assert (
        packing.pack_pieces(
            packing.split_into_pieces(documents(spark, []), TOKENIZER_FILE)
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        packing.pack_pieces(
            packing.split_into_pieces(
                documents(spark, [(1, generate_text(1, 20))]), TOKENIZER_FILE
            ),
            8,
        )
