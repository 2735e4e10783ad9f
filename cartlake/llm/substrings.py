"""Deduplicate passages across documents using relative Lempel-Ziv parsing.

Words are split on ASCII whitespace and compared verbatim. A word is a duplicate if it lies in a window of
consecutive words that also occurs in a document with a smaller ``doc_id``. Windows are matched against the original
input, so the first occurrence is always kept. Documents with a null id are excluded from matching.

Documents are split into overlapping blocks, and identical blocks are deduplicated, keeping the earliest document's.
Each block is indexed by seeds, such that identical windows have the same seed, and is then factorized against the
earliest block for each of its seeds. The first pass uses sparse seeds (minimizers) and resolves nearly all windows.
An unmatched window that shares its seed with another document goes through a second pass, seeded by its own hash.
Every window is therefore checked against its earliest occurrence, with at most one comparison per block and seed.
"""

from collections.abc import Iterator
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_append,
    array_join,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cartlake.llm.arrays import (
    to_list_array,
    map_texts,
    concat_ranges,
    hash_ngrams,
    split_on_whitespace,
)
from cartlake.llm.corpus import (
    content_digest,
    document_key,
    hint_shuffle_hash,
    to_keyed_rows,
    merge_spans,
    coalesce_array,
    sum_span_lengths,
    checkpoint_to_storage,
    stores_only_its_result,
    from_keyed_rows,
    to_valid_text,
    remove_word_spans,
    extract_words,
)

# A seed covers a block's windows with start positions from ``first`` to ``last``, inclusive.
_SEEDS_TYPE = pa.list_(
    pa.struct([("seed", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])
)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_PARSED_SCHEMA = pa.schema(
    [
        ("block", pa.int64()),
        ("owner", pa.int64()),
        ("spans", _SPANS_TYPE),
        ("seeds", _SEEDS_TYPE),
    ]
)


def factorize_greedily(target: str, reference: str) -> Iterator[tuple[int, int]]:
    """Split the target into (start, end) factors, each the longest match in the reference or a single symbol."""
    start = 0
    while start < len(target):
        end, step = start + 1, 1
        while end + step <= len(target) and target[start : end + step] in reference:
            end, step = end + step, 2 * step
        while step := step // 2:
            if end + step <= len(target) and target[start : end + step] in reference:
                end += step
        yield start, end
        start = end


def find_matching_windows(target: str, reference: str, window: int) -> set[int]:
    """Return the start positions of the target windows that occur in the reference.

    A matching window either lies within a factor or crosses one factor boundary. It cannot extend past the second
    factor, because greedy parsing would then have made that factor longer.
    """
    factors = list(factorize_greedily(target, reference))
    matches = {
        pos
        for start, end in factors
        if end - start >= window
        for pos in range(start, end - window + 1)
    }
    for (start, boundary), (_, end) in pairwise(factors):
        if end - start > window:
            crossing_starts = range(
                max(start, boundary - window) + 1, min(boundary, end - window + 1)
            )
            matches.update(
                pos
                for pos in crossing_starts
                if target[pos : pos + window] in reference
            )
    return matches


def _parse_block(request: dict, window: int) -> dict:
    """Find a block's duplicate spans and hash its unresolved windows as seeds for the next pass."""
    words = request["text"].split(" ")
    # Encode each word as one character so that Python's substring search can find the factors.
    symbols = {word: chr(code_point) for code_point, word in enumerate(words, 1)}
    reference = "\0".join(
        "".join([symbols.get(word, "\0") for word in text.split(" ")])
        for text in request["sources"]
    )
    matches = find_matching_windows("".join(map(symbols.get, words)), reference, window)
    run_starts = sorted(pos for pos in matches if pos - 1 not in matches)
    run_ends = sorted(pos for pos in matches if pos + 1 not in matches)
    unresolved = (
        pos
        for run in request["runs"]
        for pos in range(run["first"], run["last"] + 1)
        if pos not in matches
    )
    hashes = {
        pos: blake2b(
            " ".join(words[pos : pos + window]).encode(), digest_size=8
        ).digest()
        for pos in unresolved
    }
    return request | {
        "spans": [(first, last + window) for first, last in zip(run_starts, run_ends)],
        "seeds": [
            (int.from_bytes(digest, signed=True), pos, pos)
            for pos, digest in hashes.items()
        ],
    }


def _compute_minimizers(blocks: pa.Array, window: int) -> pa.Array:
    """Compute each block's seeds: the minimum word n-gram hash in each window, where n is half the window size."""
    words = split_on_whitespace(blocks)
    ngram_size = window // 2
    minimizers = hash_ngrams(words.hashes(), ngram_size).view(np.int64)
    covered = 1
    while step := min(covered, window - ngram_size + 1 - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    counts = np.diff(words.first) - window + 1
    minimizers = minimizers[concat_ranges(words.first[:-1], counts)]
    positions = concat_ranges(np.zeros_like(counts), counts)
    is_run_start = (positions == 0) | (minimizers != np.roll(minimizers, 1))
    first = positions[is_run_start].astype(np.int32)
    last = positions[np.roll(is_run_start, -1)].astype(np.int32)
    seeds = pa.StructArray.from_arrays(
        [minimizers[is_run_start], first, last], fields=list(_SEEDS_TYPE.value_type)
    )
    return to_list_array(seeds, np.flatnonzero(np.append(first, 0) == 0))


def _split_into_blocks(docs: DataFrame, window: int, block_windows: int) -> DataFrame:
    """Split documents into blocks of up to ``block_windows`` windows: a ``text`` of ``size`` words at ``offset``."""

    def build_block(offset: Column) -> Column:
        size = least(lit(block_windows + window - 1), F.size("words") - offset)
        text = array_join(F.slice("words", offset + 1, size), " ")
        return struct(offset.alias("offset"), size.alias("size"), text.alias("text"))

    offsets = when(
        F.size("words") >= window,
        sequence(lit(0), F.size("words") - window, lit(block_windows)),
    )
    return (
        docs.select(document_key(), extract_words(to_valid_text()).alias("words"))
        .where("key.doc_id IS NOT NULL")
        .select("key", inline(transform(offsets, build_block)))
        .withColumn("digest", content_digest())
    )


def _build_parse_requests(block_index: DataFrame) -> DataFrame:
    """Collect each block's ``runs`` whose seeds occur in multiple documents, and the earlier blocks to parse against.

    Seeds are aggregated to their earliest block before the shuffle, so very common passages do not cause skew.
    """
    seeds = block_index.select("block", "owner", inline("seeds"))
    seed_stats = seeds.groupBy("seed").agg(
        F.min("owner").alias("earliest"),
        F.max("owner").alias("latest"),
        min_by("block", "owner").alias("source"),
    )
    return checkpoint_to_storage(
        seeds.join(
            checkpoint_to_storage(seed_stats.where("earliest < latest").drop("latest")),
            "seed",
        )
        .where("block != source")
        .groupBy("block", "owner")
        .agg(
            collect_list(struct("first", "last")).alias("runs"),
            collect_set(when(col("earliest") < col("owner"), col("source"))).alias(
                "sources"
            ),
        )
    )


def _parse_requested_blocks(
    requests: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    """Parse the requested blocks. A block has at most one source per window, so its row size is bounded."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch[start : start + 500].to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [_parse_block(request, window) for request in rows], _PARSED_SCHEMA
                )

    sources = (
        requests.select("block", explode("sources").alias("source"))
        .join(texts.toDF("source", "text"), "source")
        .groupBy("block")
        .agg(collect_list("text").alias("sources"))
    )
    rows = requests.drop("sources").join(texts, "block").join(sources, "block", "left")
    return checkpoint_to_storage(
        rows.withColumn("sources", coalesce_array("sources")).mapInArrow(
            parse_batches, from_arrow_schema(_PARSED_SCHEMA)
        )
    )


@stores_only_its_result
def _find_duplicate_spans(
    docs: DataFrame, window: int, block_windows: int
) -> DataFrame:
    """Return the ``key`` and duplicate ``spans`` of each document that contains duplicate words."""
    blocks = _split_into_blocks(docs, window, block_windows)
    seeds = map_texts(lambda texts: _compute_minimizers(texts, window), _SEEDS_TYPE)
    seeded_blocks = checkpoint_to_storage(
        blocks.withColumn("seeds", seeds).drop("text")
    )
    block_index = checkpoint_to_storage(
        seeded_blocks.groupBy("digest")
        .agg(F.min("key.doc_id").alias("owner"), any_value("seeds").alias("seeds"))
        .withColumn("block", monotonically_increasing_id())
    )
    requests = _build_parse_requests(block_index)
    required_ids = requests.select(
        explode(array_append("sources", col("block"))).alias("block")
    ).distinct()
    required_blocks = checkpoint_to_storage(
        block_index.join(required_ids, "block").select("digest", "block")
    )
    distinct_blocks = blocks.select("digest", "text").dropDuplicates(["digest"])
    texts = checkpoint_to_storage(
        distinct_blocks.join(required_blocks, "digest").select("block", "text")
    )
    first_pass = _parse_requested_blocks(requests, texts, window)
    second_pass = _parse_requested_blocks(
        _build_parse_requests(first_pass), texts, window
    )

    with_owners = (
        seeded_blocks.drop("seeds").distinct().join(block_index.drop("seeds"), "digest")
    )
    full_block_spans = with_owners.where("owner < key.doc_id").selectExpr(
        "key", "offset AS start", "offset + size AS end"
    )
    parsed_spans = (
        with_owners.where("owner = key.doc_id")
        .join(first_pass.union(second_pass).select("block", inline("spans")), "block")
        .selectExpr("key", "offset + start AS start", "offset + end AS end")
    )
    return (
        full_block_spans.union(parsed_spans)
        .groupBy("key")
        .agg(merge_spans("start", "end").alias("spans"))
    )


def remove_duplicate_spans(
    docs: DataFrame, window: int = 50, block_windows: int = 400
) -> DataFrame:
    """Return all rows of ``docs`` with duplicate spans removed from ``text``.

    Adds ``removed_spans`` (zero-based, half-open word ranges in the input) and ``n_removed`` (the number of words
    removed), replacing any existing columns with those names. Whitespace in the remaining text is preserved, and
    null text stays null. Repeats within a document, or across rows with the same id, do not count as duplicates.
    Empty input produces empty output.
    """
    if window < 2 or block_windows < 1:
        raise ValueError("a window needs two words, and a block one window")
    rows = to_keyed_rows(docs).join(
        hint_shuffle_hash(_find_duplicate_spans(docs, window, block_windows)),
        "key",
        "left",
    )
    spans = coalesce_array("spans")
    text = remove_word_spans(col("row.text"), spans)
    return from_keyed_rows(
        rows, text=text, removed_spans=spans, n_removed=sum_span_lengths(spans)
    )
