"""Packing tokenized documents into training sequences of a fixed length.

This is shortest-pack-first histogram packing (Krell et al., "Efficient Sequence Packing without
Cross-contamination"). The plan is made from the histogram of lengths alone, so its size and cost depend on the
sequence length and not on the corpus. Pieces then find their place by their rank among those of equal length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from cartlake.llm.corpus import checkpoint_to_storage
from cartlake.llm.encoding import ID_BYTES, token_ids
from cartlake.sources.tables import create_local_dataframe

# Pieces of one length are ranked in this many groups, so that the commonest length is shared among all tasks.
_NUM_STRIPES = 2**16
_STRIPES_PER_BAND = 2**8


class PackingPattern(NamedTuple):
    """``count`` sequences that each hold pieces of these lengths, in this order."""

    lengths: tuple[int, ...]
    count: int


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Place the lengths, longest first, each into the packs with the most room left, else into new ones."""
    by_room: dict[int, list[PackingPattern]] = {}

    def file(lengths: tuple[int, ...], count: int) -> None:
        if lengths and count:
            by_room.setdefault(capacity - sum(lengths), []).append(
                PackingPattern(lengths, count)
            )

    for length, left in sorted(histogram.items(), reverse=True):
        while left and (room := max(by_room, default=0)) >= length:
            pattern = by_room[room].pop()
            if not by_room[room]:
                del by_room[room]
            placed = min(left, pattern.count)
            file(pattern.lengths, pattern.count - placed)
            file((*pattern.lengths, length), placed)
            left -= placed
        full_packs, rest = divmod(left, capacity // length)
        file((length,) * (capacity // length), full_packs)
        file((length,) * rest, 1)
    return sorted(
        (pattern for patterns in by_room.values() for pattern in patterns), reverse=True
    )


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """For each length of each pattern, the ranks of the pieces that it takes and where they go."""
    next_rank, first_sequence = Counter(), 0
    for lengths, count in patterns:
        offset = 0
        for length, repeats in Counter(lengths).items():
            yield length, next_rank[length], next_rank[
                length
            ] + repeats * count, repeats, first_sequence, offset
            next_rank[length] += repeats * count
            offset += repeats * length
        first_sequence += count


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and cut it into pieces of ``capacity`` ids and one for the rest.

    A piece has ``doc_id``, ``start`` (the document's ids before it), ``length``, ``doc_tokens`` and ``token_ids``
    (little-endian unsigned 32-bit integers). An empty or null text gives one piece that holds ``end_id``. A
    repeated row is cut as often as it occurs, a null id is carried along, other columns are ignored, and no rows
    give no pieces.
    """
    ids = concat(token_ids(tokenizer_file), lit(end_id.to_bytes(ID_BYTES, "little")))
    piece_bytes = capacity * ID_BYTES
    total = octet_length("ids")
    pieces = transform(
        sequence(lit(1), total, lit(piece_bytes)),
        lambda at: substring("ids", at, piece_bytes),
    )
    return (
        docs.select("doc_id", ids.alias("ids"))
        .select(
            "doc_id",
            total.alias("total"),
            posexplode(pieces).alias("number", "token_ids"),
        )
        .select(
            "doc_id",
            (col("number").cast("long") * capacity).alias("start"),
            expr(f"octet_length(token_ids) div {ID_BYTES}").alias("length"),
            expr(f"total div {ID_BYTES}").alias("doc_tokens"),
            "token_ids",
        )
    )


def _compute_stripe_offsets(rows: DataFrame) -> DataFrame:
    """For each stripe of each length, the pieces in the stripes ``before``. They are added up band by band."""

    def earlier(order: str, *within: str) -> Column:
        before = (
            Window.partitionBy(*within)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return zeroifnull(F.sum("count").over(before))

    stripes = (
        rows.groupBy("length", "stripe")
        .count()
        .withColumn("band", expr(f"stripe div {_STRIPES_PER_BAND}"))
    )
    bands = stripes.groupBy("length", "band").agg(F.sum("count").alias("count"))
    bands = bands.select("length", "band", earlier("band", "length").alias("before"))
    before = col("before") + earlier("stripe", "length", "band")
    return stripes.join(bands, ["length", "band"]).select(
        "length", "stripe", before.alias("before")
    )


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add each piece's ``sequence_id`` (from 0, without gaps) and its ``offset`` in that sequence.

    Pieces have ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``. The result does not depend on how
    they are partitioned. Pieces that are equal in all three get different places, in no particular order.
    """
    stripe = pmod(xxhash64("doc_id", "start"), lit(_NUM_STRIPES))
    rows = checkpoint_to_storage(
        pieces.select("length", stripe.alias("stripe"), struct("*").alias("row"))
    )
    histogram = dict(
        rows.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    # Each length adds at most three patterns, so this table is bounded by the capacity.
    slots = create_local_dataframe(
        pieces.sparkSession,
        list(_iter_slots(shortest_pack_first(histogram, capacity))),
        "slot long, first_rank long, end_rank long, repeats long, first_sequence long, first_offset long",
    )

    within_stripe = row_number().over(
        Window.partitionBy("length", "stripe").orderBy("row.doc_id", "row.start")
    )
    place = (
        col("row")
        .withField(
            "sequence_id", expr("first_sequence + (rank - first_rank) div repeats")
        )
        .withField(
            "offset", expr("first_offset + (rank - first_rank) % repeats * length")
        )
    )
    return (
        rows.join(_compute_stripe_offsets(rows), ["length", "stripe"])
        .withColumn("rank", col("before") + within_stripe - 1)
        .join(
            broadcast(slots),
            expr("length = slot AND rank >= first_rank AND rank < end_rank"),
        )
        .select(place.alias("row"))
        .select("row.*")
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """One row per ``sequence_id``, with its padded ``token_ids`` and the ``piece_lengths`` for attention masks.

    A sequence is padded to ``capacity`` unless its length is a power of two already.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "length", "token_ids"))).alias(
            "pieces"
        ),
    )
    ids = aggregate(
        "pieces.token_ids", lit(b""), lambda so_far, piece: concat(so_far, piece)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padded = rpad(
        ids,
        (padded_length * ID_BYTES).cast("int"),
        lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.length").alias("piece_lengths"),
        padded.alias("token_ids"),
    )
