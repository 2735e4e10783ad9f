import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cartlake.llm import queries, token_counts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    make_edge_case_documents,
)

TOKENIZER_FILE = queries.get_tokenizer_path(queries.COUNTING_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)


def count_tokens(text: str | None) -> int:
    return len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False))


def prefix_tokens(text: str) -> list[int]:
    return [count_tokens(text[:length]) for length in range(1, len(text) + 1)]


def test_prefix_counts_match_reference_tokenizer(corpus):
    fragments = [
        *" \t\n.!'aelrstvRS09éßİΣ日😀½  \x00\x1c<|>≠̣́각Å️",
        "'re",
        "'ll",
        "the",
        "ing",
        "aaaa",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(3_000)]
    texts += [
        "".join(chr(rng.randrange(0x3100)) for _ in range(8)) for _ in range(1_000)
    ]
    texts += [text[:300] for _, text in corpus[:15]] + [
        "a" * 200,
        "a" * 199 + "b",
        "!" * 150,
        "ha" * 90,
    ]
    actual = token_counts.PrefixTables(Path(TOKENIZER_FILE).read_text("utf-8")).compute(
        [pa.array(texts)]
    )
    for text, counts in zip(texts, pa.chunked_array(actual).to_pylist(), strict=True):
        assert counts == prefix_tokens(text), ascii(text)


def test_corpus_counts_match_reference_tokenizer(spark, data_dir, corpus):
    actual_df = queries.document_token_counts(spark, data_dir).drop("chars_in_limit")
    expected_counts = [
        (doc_id, len(text.encode()), count_tokens(text)) for doc_id, text in corpus
    ]
    assert collect_row_counts(actual_df) == Counter(
        (*row, row[2] > 2048) for row in expected_counts
    )


def test_count_tokens_handles_edge_cases_and_empty_input(spark):
    counts_df = token_counts.count_tokens(
        make_edge_case_documents(spark), TOKENIZER_FILE
    )
    assert counts_df.columns == make_edge_case_documents(spark).columns
    assert collect_row_counts(counts_df, "doc_id", "n_tokens") == Counter(
        (doc_id, count_tokens(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        token_counts.count_tokens(documents(spark, []), TOKENIZER_FILE).collect() == []
    )
    assert (
        token_counts.count_tokens(documents(spark, [(1, None)]), TOKENIZER_FILE)
        .first()
        .n_tokens
        == 0
    )


@pytest.mark.parametrize("budget", [0, 1, 4, 100])
def test_truncation_keeps_longest_prefix_within_budget(spark, budget):
    texts = ["Internationally, they're  photographers 😀 ", "", "😀😀"]
    truncated_df = token_counts.truncate_to_budget(
        token_counts.count_tokens(documents(spark, enumerate(texts)), TOKENIZER_FILE),
        budget,
    )
    expected_prefixes = [
        max(text[:n] for n in range(len(text) + 1) if count_tokens(text[:n]) <= budget)
        for text in texts
    ]
    actual_df = truncated_df.select(
        "text", "n_tokens", token_counts.count_prefix_tokens(9)
    )
    assert collect_row_counts(actual_df) == Counter(
        (text, count_tokens(text), count_tokens(text[:9])) for text in expected_prefixes
    )


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="lower-casing"):
        token_counts.count_tokens(
            documents(spark, []), queries.get_tokenizer_path(queries.PACKING_TOKENIZER)
        )
