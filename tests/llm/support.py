"""Small test corpora and shared test helpers."""

import random
from collections import Counter
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cartlake.sources.tables import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "words",
    "spans",
    "score",
    "fingerprint",
    "group",
    "bucket",
    "node",
    "digest",
    "block",
    "length",
    "start",
    "offset",
    "secrets",
    "licenses",
    "n_tokens",
    "prefix_tokens",
    "n_removed",
    "count",
    "_rank",
    "a.b",
)


def generate_text(seed: int, n_words: int, vocab_size: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "Two WORDS"),
    (6, "ÉCOLE İstanbul 日本語 😀 no\u00a0break \x00 e\u0301"),
    (7, generate_text(7, 70)),
    (7, generate_text(7, 70)),
    (8, generate_text(8, 60)),
    (8, generate_text(9, 60)),
    (9, generate_text(7, 70)),
    (None, generate_text(8, 60)),
    (None, generate_text(10, 60)),
    (None, None),
    (-(2**62), generate_text(11, 40_000)),
    (2**62, "x" * 150_000),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], lang: str | None = None
) -> DataFrame:
    """Create a multi-partition documents DataFrame from (doc_id, text) tuples."""
    document_rows = [
        (doc_id, text, lang, None, None if text is None else len(text))
        for doc_id, text in rows
    ]
    return create_local_dataframe(spark, document_rows, DOCUMENT_SCHEMA).repartition(3)


def make_edge_case_documents(
    spark: SparkSession, extra_rows: Iterable[tuple] = ()
) -> DataFrame:
    """Create a documents DataFrame from ``EDGE_CASE_ROWS`` and ``extra_rows``, adding all ``CONFLICTING_COLUMNS``."""
    return documents(spark, [*EDGE_CASE_ROWS, *extra_rows]).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a Counter of nested tuples for order-independent comparison."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        to_hashable(row) for row in (df.select(*columns) if columns else df).collect()
    )


def compute_component_ids(
    doc_ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component by brute force over all pairs of row indices."""
    labels = list(range(len(doc_ids)))
    for right in range(len(doc_ids)):
        for left in range(right):
            if labels[left] != labels[right] and has_edge(left, right):
                labels = [
                    labels[left] if label == labels[right] else label
                    for label in labels
                ]
    min_id_by_label = {}
    for doc_id, label in sorted(
        (doc_id, label) for doc_id, label in zip(doc_ids, labels) if doc_id is not None
    ):
        min_id_by_label.setdefault(label, doc_id)
    return [min_id_by_label.get(label) for label in labels]
