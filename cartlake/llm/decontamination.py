"""Detect and remove benchmark contamination in training documents using only built-in Spark functions.

Texts are normalized by lowercasing A-Z and splitting on every non-alphanumeric ASCII character. A benchmark has
the columns ``item_id`` and ``text``. Its windows are all n-grams of ``window`` words; a shorter item forms a single
window, and an item with no words is ignored. A document word is a hit if it falls within an occurrence of a window.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    translate,
    xxhash64,
    zeroifnull,
)

from cartlake.llm.corpus import (
    document_key,
    to_keyed_rows,
    merge_spans,
    coalesce_array,
    sum_span_lengths,
    checkpoint_to_storage,
    from_keyed_rows,
    to_valid_text,
    remove_word_spans,
    extract_words,
)

_SEPARATOR_CHARS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
# The separators as a character class. Java uses a lookup table for single characters but tests ranges sequentially.
_SEPARATORS = "".join(rf"\x{ord(character):02X}" for character in _SEPARATOR_CHARS)
# Positions are exploded from blocks of this many words to avoid copying a long document once per word.
_BLOCK_WORDS = 256
# Length of the prefix hashed at every position; full windows are compared only where the prefix matches.
_PREFIX_WORDS = 5


def _normalize_words() -> Column:
    """Split the text into words. One pass lowercases it and maps separators to spaces, so the split needs no regex."""
    normalized = translate(
        to_valid_text(),
        string.ascii_uppercase + _SEPARATOR_CHARS,
        string.ascii_lowercase + " " * len(_SEPARATOR_CHARS),
    )
    return array_remove(split(normalized, " "), "").alias("words")


def build_benchmark_windows(benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Return each distinct ``window`` of normalized words with the ``item_ids`` that contain it."""
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    return (
        benchmark.select("item_id", _normalize_words())
        .select(
            "item_id",
            explode(transform(starts, lambda pos: F.slice("words", pos, window))).alias(
                "window"
            ),
        )
        .filter(size("window") > 0)
        .groupBy("window")
        .agg(collect_set("item_id").alias("item_ids"))
    )


def _scan(
    docs: DataFrame, windows: DataFrame, window: int, prefix_length: int
) -> DataFrame:
    """Find all occurrences of ``windows``, which must be small enough to broadcast. Documents are not shuffled."""
    prefixes = windows.groupBy(
        xxhash64(F.slice("window", 1, prefix_length)).alias("head")
    ).agg(collect_set(size("window")).alias("lengths"))
    blocks = transform(
        sequence(lit(0), size("words"), lit(_BLOCK_WORDS)),
        lambda offset: F.slice("words", offset + 1, _BLOCK_WORDS + window - 1),
    )
    positions = sequence(lit(1), least(size("words") + 1, lit(_BLOCK_WORDS)))
    start = col("block") * _BLOCK_WORDS + col("at") - 1
    return (
        docs.select(document_key(), _normalize_words())
        .select(
            "key",
            size("words").alias("n_words"),
            posexplode(blocks).alias("block", "words"),
        )
        .withColumn("at", explode(positions))
        .join(
            broadcast(prefixes),
            xxhash64(F.slice("words", col("at"), prefix_length)) == col("head"),
        )
        .withColumn("length", explode("lengths"))
        .join(
            broadcast(windows),
            F.slice("words", col("at"), col("length")) == col("window"),
        )
        .select(
            "key",
            "n_words",
            start.alias("start"),
            (start + col("length")).alias("end"),
            "item_ids",
        )
    )


def _find_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    broadcast_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Return the documents with hits. A benchmark over ``broadcast_bytes`` is sharded, with one scan per shard."""
    windows = checkpoint_to_storage(build_benchmark_windows(benchmark, window))
    row_bytes = octet_length(array_join("window", "")) + 16 * (
        size("window") + size("item_ids") + 4
    )
    # The hash table stores each window twice: once as the key and once in the row.
    total_bytes, min_length = windows.select(
        2 * F.sum(row_bytes), F.min(size("window"))
    ).first()
    num_shards = math.ceil((total_bytes or 1) / broadcast_bytes)
    prefix_length = min(min_length or 1, _PREFIX_WORDS)
    hits = [
        checkpoint_to_storage(
            _scan(
                docs,
                windows.filter(pmod(xxhash64("window"), lit(num_shards)) == shard),
                window,
                prefix_length,
            )
        )
        for shard in range(num_shards)
    ]
    item_ids = sort_array(array_distinct(flatten(collect_set("item_ids"))))
    return (
        reduce(DataFrame.union, hits)
        .distinct()
        .groupBy("key", "n_words")
        .agg(merge_spans("start", "end").alias("spans"), item_ids.alias("item_ids"))
        .withColumn("n_hit", sum_span_lengths(col("spans")))
        .withColumn(
            "contaminated",
            100 * col("n_hit") >= min_percent * col("n_words").cast("long"),
        )
        .drop("n_words")
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` for each document.

    ``spans`` are the zero-based, half-open ranges of matched words. A document is contaminated if at least one
    word and at least ``min_percent`` (default 5) of its words match. The other options are ``window`` (default 13)
    and ``broadcast_bytes`` (default 128 MB). An item with a null id produces hits but is omitted from ``item_ids``.

    Null text has no words. Every input row is reported, including duplicates and rows with a null id, and other
    columns are ignored. Empty input returns no rows, and an empty benchmark produces no hits.
    """
    n_words = size(extract_words(to_valid_text(), _SEPARATORS)).cast("long")
    return (
        docs.select(document_key(), n_words.alias("n_words"))
        .join(
            checkpoint_to_storage(_find_benchmark_hits(docs, benchmark, **options)),
            "key",
            "left",
        )
        .select(
            "key.doc_id",
            "n_words",
            zeroifnull("n_hit").alias("n_hit"),
            coalesce_array("spans").alias("spans"),
            coalesce_array("item_ids").alias("item_ids"),
            coalesce("contaminated", lit(False)).alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, leaving the rest unchanged."""
    contaminated = checkpoint_to_storage(
        _find_benchmark_hits(docs, benchmark, **options)
        .filter("contaminated")
        .select("key")
    )
    return from_keyed_rows(to_keyed_rows(docs).join(contaminated, "key", "left_anti"))


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove matched words from ``text``, keeping all rows. Texts without hits, including nulls, are unchanged."""
    spans = checkpoint_to_storage(
        _find_benchmark_hits(docs, benchmark, **options).select("key", "spans")
    )
    text = remove_word_spans(col("row.text"), col("spans"), _SEPARATORS)
    return from_keyed_rows(to_keyed_rows(docs).join(spans, "key", "left"), text=text)
