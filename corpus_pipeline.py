"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
their input columns, including extra ones. Text is never truncated, and null text is treated as empty. Rows with a
null or duplicate ID are evaluated on their own text; near-deduplication keeps one of each set of duplicate rows.
Empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, zeroifnull

from cartlake.llm import decontamination, packing, secret_scan, simhash, toxicity
from cartlake.llm.corpus import read_table, stores_only_its_result
from cartlake.llm.queries import (
    PACKING_TOKENIZER,
    SEQUENCE_LENGTH,
    get_tokenizer_path,
    read_training_labels,
)
from cartlake.session import build_session, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labelled documents in ``sf_dir``."""
    labels = read_training_labels(spark, sf_dir)
    model = toxicity.train_classifier(read_table(spark, sf_dir, "documents"), labels)
    return toxicity.drop_toxic(docs, model, labels)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash cluster. Documents with no words form a single cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and adjust ``n_chars`` by the length change. Other rows are unchanged."""
    text_length = zeroifnull(length("text"))
    redacted_df = secret_scan.redact_secrets(
        docs.withColumn("n_chars", col("n_chars") - text_length)
    )
    return redacted_df.withColumn("n_chars", col("n_chars") + text_length)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a training sequence."""
    chunks = packing.split_into_pieces(
        docs, get_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_LENGTH
    )
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", crc32("token_ids")), SEQUENCE_LENGTH
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", redact_secrets),
    ("packing", pack),
]


@stores_only_its_result
def _apply_stages(docs: DataFrame, stages: list, sf_dir: str) -> DataFrame:
    *upstream_stages, (_, stage) = stages
    return stage(
        docs.sparkSession,
        _apply_stages(docs, upstream_stages, sf_dir) if upstream_stages else docs,
        sf_dir,
    )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written to the shared folder as Parquet and deleted once the next stage has consumed it.
    """
    return _apply_stages(read_table(spark, sf_dir, "documents"), STAGES, sf_dir)


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Clean a corpus and write it as padded training sequences."
    )
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("target", help="new Parquet folder for the sequences")
    args = parser.parse_args()
    session = build_session("corpus pipeline")
    with scratch_scope(session):
        packing.assemble_sequences(
            run(session, args.data), SEQUENCE_LENGTH
        ).write.parquet(args.target)
