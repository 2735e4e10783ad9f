"""Column expressions and join helpers shared by the corpus operators."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from cartlake.functions.base import ColumnOrName, as_column, bind
from cartlake.session import materialize, scratch_folder, scratch_scope
from cartlake.sources.folders import escape_glob

# Space, tab and the ASCII line breaks, as the body of a regex character class.
WHITESPACE = r"\x20\t\n\x0B\f\r"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def checkpoint_to_storage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` to shared storage and have Spark clean up its shuffle files immediately.

    Shuffle files would otherwise accumulate until the next garbage collection, and some steps shuffle the full corpus.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(df, path, "zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def stores_only_its_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to checkpoint its result and delete its intermediate checkpoints."""

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = scratch_folder(df.sparkSession)
        with scratch_scope(df.sparkSession):
            return checkpoint_to_storage(step(df, *args, **kwargs), path)

    return wrapper


def limit_arrow_batch_size() -> None:
    """Cap Arrow batches at 4 MB unless already configured, since each task holds several off-heap copies."""
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def to_valid_text(text: ColumnOrName = "text") -> Column:
    """Convert the text to valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(as_column(text), lit("")))


def extract_words(text: Column, separators: str = WHITESPACE) -> Column:
    return regexp_extract_all(text, lit(f"[^{separators}]+"), 0)


def content_digest(text: ColumnOrName = "text") -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, used to deduplicate without comparing full texts."""
    return unhex(substring(sha2(to_valid_text(text), 256), 1, 32))


def document_key() -> Column:
    """Return a non-null join key that distinguishes documents with the same id but different texts."""
    return struct("doc_id", xxhash64("text").alias("version")).alias("key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return a join ``key`` and a ``row`` struct. Nesting keeps input columns from colliding with temporary ones."""
    return docs.select(document_key(), struct("*").alias("row"))


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a table that grows with the corpus and is joined to the document texts.

    This prevents a broadcast, so the plan is the same at any scale, and avoids sorting the texts.
    """
    return df.hint("shuffle_hash")


def from_keyed_rows(keyed_df: DataFrame, **outputs: Column) -> DataFrame:
    """Invert ``to_keyed_rows``, adding or replacing the columns in ``outputs``."""
    row = col("row")
    for name, value in outputs.items():
        row = row.withField(name, value)
    return keyed_df.select(row.alias("row")).select("row.*")


def merge_spans(start: str, end: str) -> Column:
    """Aggregate half-open intervals into a sorted array of (start, end), merging overlapping and adjacent ones.

    With starts and ends sorted separately, a gap occurs exactly where a start is greater than the previous end.
    """

    def merge(bounds: Column) -> Column:
        starts, ends = bounds[0], bounds[1]
        merged_starts = F.filter(
            starts, lambda pos, i: (i == 0) | (pos > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda pos, i: (i == size(ends) - 1) | (pos < get(starts, i + 1))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda lo, hi: struct(lo.alias("start"), hi.alias("end")),
        )

    return bind(
        F.array(*(sort_array(collect_list(column)) for column in (start, end))), merge
    )


def coalesce_array(array: ColumnOrName) -> Column:
    return coalesce(as_column(array), F.array())


def sum_span_lengths(spans: Column) -> Column:
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def remove_word_spans(
    text: Column, spans: Column, separators: str = WHITESPACE
) -> Column:
    """Remove the words in ``spans`` (word positions from ``merge_spans``) along with their trailing separators."""

    def join_remaining_words(words: Column) -> Column:
        gaps = zip_with(
            array_prepend(spans["end"], 0),
            array_append(spans["start"], size(words)),
            lambda start, end: F.slice(words, start + 1, end - start),
        )
        return array_join(flatten(gaps), "")

    words_with_separators = regexp_extract_all(
        text, lit(f"[{separators}]*[^{separators}]+[{separators}]*"), 0
    )
    return when(
        size(spans) > 0, bind(words_with_separators, join_remaining_words)
    ).otherwise(text)
