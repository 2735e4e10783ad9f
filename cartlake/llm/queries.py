"""Report queries that apply the corpus operators to the tables in a data directory, with one compact row per result."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from cartlake.llm import (
    decontamination,
    licenses,
    packing,
    simhash,
    substrings,
    token_counts,
    toxicity,
)
from cartlake.llm.corpus import read_table, to_valid_text, extract_words

SEQUENCE_LENGTH = 1024
TOKEN_LIMIT = 2048
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Flag the 20% of documents whose labels are held out for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, with predictions at 0.5 and at the per-language threshold."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_training_labels(spark, data_dir)
    scored = toxicity.classify_toxicity(
        docs, toxicity.train_classifier(docs, labels), labels
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "lang",
        "threshold",
        "rejected",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's training sequence and offset, with a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.split_into_pieces(
        docs, get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), SEQUENCE_LENGTH
    )
    with_checksums = pieces.select(
        "doc_id", "start", "length", crc32("token_ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_pieces(with_checksums, SEQUENCE_LENGTH)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words matching benchmark passages, and a digest of the matched item ids."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the number of code points that fit within ``TOKEN_LIMIT``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    with_counts = token_counts.count_tokens(
        docs.withColumn("n_bytes", zeroifnull(octet_length("text")).cast("long")),
        get_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    over_limit = col("n_tokens") > TOKEN_LIMIT
    max_chars = when(over_limit, token_counts.max_prefix_length(TOKEN_LIMIT)).otherwise(
        size("prefix_tokens")
    )
    return with_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        over_limit.alias("over_limit"),
        max_chars.cast("long").alias("chars_in_limit"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    components = simhash.find_simhash_components(
        read_table(spark, data_dir, "documents")
    )
    return components.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, their strictest terms, and the matches as ``license:start:end``."""
    matches = col("licenses")
    spans = transform(
        matches, lambda match: concat_ws(":", match.license, match.start, match.end)
    )
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        size(matches).cast("long").alias("n_matches"),
        array_join(sort_array(array_distinct(matches["license"])), ",").alias(
            "license_ids"
        ),
        licenses.get_strictest_terms(matches).alias("terms"),
        coalesce(array_max(matches["coverage"]), lit(0.0)).alias("coverage"),
        array_join(spans, ",").alias("spans"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words duplicated from earlier documents, and a digest of the remaining words."""
    deduplicated = substrings.remove_duplicate_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_removed", extract_words(to_valid_text()).alias("kept")
    ).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )
