"""Token counts for full texts and all their prefixes, used to truncate to a token budget without re-encoding."""

from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    get,
    least,
    left,
    lit,
    size,
    transform,
    when,
    zeroifnull,
)

from cartlake.llm.arrays import (
    make_byte_class,
    in_class,
    to_list_array,
    map_text_stream,
    lengths_to_offsets,
    concat_ranges,
)
from cartlake.llm.corpus import to_valid_text
from cartlake.llm.prefix_bpe import PrefixCounter, validate_tokenizer_definition
from cartlake.llm.segments import RaggedArray, map_segments

_SPACE = make_byte_class(b" \t\n\r")


def _compute_count_deltas(counter: PrefixCounter, words: pa.Array) -> RaggedArray:
    """Return the change in token count at each character of each word."""
    order = pc.sort_indices(words).to_numpy()
    lengths = pc.utf8_length(words).to_numpy()
    offsets = lengths_to_offsets(lengths)
    counts = np.empty(offsets[-1], np.int32)
    counts[concat_ranges(offsets[order], lengths[order])] = counter.count_prefixes(
        word.as_py() for word in words.take(order)
    )
    deltas = np.diff(counts, prepend=np.int32(0))
    deltas[offsets[:-1]] = counts[offsets[:-1]]
    return deltas, offsets


class PrefixTables:
    """Computes prefix token counts with dynamic programming, once per distinct word since tokens never span whitespace."""

    def __init__(self, definition: str):
        validate_tokenizer_definition(definition)
        self._definition = definition

    def compute(self, chunks: Iterable[pa.Array]) -> Iterator[pa.Array]:
        compute_deltas = partial(_compute_count_deltas, PrefixCounter(self._definition))
        for deltas, offsets in map_segments(
            chunks, partial(in_class, table=_SPACE), compute_deltas
        ):
            cumsum = lengths_to_offsets(deltas)
            yield to_list_array(
                (cumsum[1:] - np.repeat(cumsum[offsets[:-1]], np.diff(offsets))).astype(
                    np.int32
                ),
                offsets,
            )


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens`` and ``prefix_tokens``, the token counts of the first 1, 2, ... code points encoded separately.

    Counts match the ``tokenizers`` library without added BOS or EOS tokens; a special token that appears in the
    text counts as one. Prefix counts are not monotonic, since a partial word may need more tokens than the full
    word. Empty or null text has no prefixes and 0 tokens. All rows and columns are preserved, except that existing
    columns with these two names are overwritten. Executors do not need access to the tokenizer file.
    """
    tables = PrefixTables(Path(tokenizer_path).read_text("utf-8"))
    counted_docs = docs.withColumn(
        "prefix_tokens", map_text_stream(tables.compute, pa.list_(pa.int32()))
    )
    return counted_docs.withColumn(
        "n_tokens", count_prefix_tokens(size("prefix_tokens"))
    )


def count_prefix_tokens(length: Column | int) -> Column:
    """Return the token count of the first ``length`` code points, or of the full text if it is shorter.

    Applies to the output of ``count_tokens``.
    """
    last_index = least(lit(length), size("prefix_tokens")) - 1
    return zeroifnull(get("prefix_tokens", last_index)).cast("long")


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix with at most ``budget`` tokens.

    Applies to the output of ``count_tokens``.
    """
    valid_lengths = transform(
        "prefix_tokens", lambda count, index: when(count <= budget, index + 1)
    )
    return zeroifnull(array_max(valid_lengths))


def truncate_to_budget(counted_docs: DataFrame, budget: Column | int) -> DataFrame:
    """Truncate texts from ``count_tokens`` to ``max_prefix_length`` and update their counts. Null texts become empty."""
    truncated = counted_docs.withColumn(
        "prefix_tokens", F.slice("prefix_tokens", 1, max_prefix_length(budget))
    )
    length = size("prefix_tokens")
    return truncated.withColumns(
        {"text": left(to_valid_text(), length), "n_tokens": count_prefix_tokens(length)}
    )
