"""Convert conversations into prefix-target training examples using only built-in Spark functions.

A conversation is the set of rows sharing a ``conv_id`` (null is a valid ID), each with ``turn``, ``role`` and
``text``. Rows are ordered by turn (nulls last), then by role and text; duplicate rows are kept as separate turns.
A null role or text is treated as empty. Other columns are ignored, and empty input gives no examples. Template::

    <s>[SYS]system text[/SYS][INST]user text[/INST][ANS]assistant text</s>[ROLE]other role[TEXT]its text[/ROLE]

Control tokens in the text are escaped by inserting a backslash after their first character, even if there are
backslashes there already. This prevents text from injecting a turn and makes the round trip lossless.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count,
    greatest,
    inline,
    lead,
    left,
    length,
    lit,
    posexplode,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from cartlake.functions.base import bind
from cartlake.llm.corpus import to_valid_text

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}
OTHER_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")

_CONTROL_TOKENS = (
    BOS_TOKEN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *OTHER_ROLE_MARKERS,
)
_CONTROL_START = "|".join(
    rf"\{token[0]}(?=\\*{re.escape(token[1:])})" for token in _CONTROL_TOKENS
)
_TURN_END = "|".join(
    re.escape(markers[-1]) for markers in (*ROLE_MARKERS.values(), OTHER_ROLE_MARKERS)
)


def escape(text: Column) -> Column:
    return regexp_replace(text, rf"(?=[<\[])({_CONTROL_START})", r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"(?=[<\[])({_CONTROL_START})\\", "$1")


def _render_turn(role: Column, text: Column) -> Column:
    prefix = concat(
        lit(OTHER_ROLE_MARKERS[0]), escape(role), lit(OTHER_ROLE_MARKERS[1])
    )
    suffix = lit(OTHER_ROLE_MARKERS[2])
    for name, markers in ROLE_MARKERS.items():
        prefix = when(role == name, markers[0]).otherwise(prefix)
        suffix = when(role == name, markers[1]).otherwise(suffix)
    return concat(prefix, escape(text), suffix)


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into an array of its original (role, text) turns."""

    def parse_other_role(parts: Column) -> Column:
        return array(
            unescape(substr(parts[0], lit(len(OTHER_ROLE_MARKERS[0]) + 1))), parts[1]
        )

    def parse_turn(turn: Column) -> Column:
        fields = bind(split(turn, re.escape(OTHER_ROLE_MARKERS[1])), parse_other_role)
        for name, (prefix, _) in ROLE_MARKERS.items():
            known_role_fields = array(lit(name), substr(turn, lit(len(prefix) + 1)))
            fields = when(turn.startswith(prefix), known_role_fields).otherwise(fields)
        return bind(
            fields,
            lambda pair: struct(pair[0].alias("role"), unescape(pair[1]).alias("text")),
        )

    turns = split(substr(formatted, lit(len(BOS_TOKEN) + 1)), _TURN_END)
    return transform(F.filter(turns, lambda turn: turn != ""), parse_turn)


def extract_trainable_text() -> Column:
    """Return the unescaped text covered by the loss mask, for rows produced by ``expand_replies``."""
    return unescape(
        substring("text", col("loss_start") + 1, col("loss_end") - col("loss_start"))
    )


def _build_transcripts(conversations: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Build each conversation's ``transcript`` and ``targets`` (each example's end offset and loss mask)."""
    prefix, suffix = ROLE_MARKERS["assistant"]
    role = to_valid_text("role")
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "piece"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turns = (
        conversations.select(
            "conv_id",
            "turn",
            role.alias("role"),
            _render_turn(role, to_valid_text()).alias("piece"),
        )
        .withColumn("size", length("piece"))
        .withColumns(
            {
                "n_turns": row_number().over(turn_window).cast("long"),
                "end": (F.sum("size").over(cumulative_window) + len(BOS_TOKEN)).cast(
                    "int"
                ),
                "is_last": lead("size").over(turn_window).isNull(),
            }
        )
    )

    is_reply = col("role") == "assistant"
    end = col("end")
    target = struct(
        "n_turns",
        "end",
        when(is_reply, end - col("size") + len(prefix))
        .otherwise(end)
        .alias("loss_start"),
        when(is_reply, end - len(suffix)).otherwise(end).alias("loss_end"),
    )
    rendered_turns = sort_array(collect_list(struct("n_turns", "piece")))["piece"]
    return turns.groupBy("conv_id").agg(
        concat(lit(BOS_TOKEN), array_join(rendered_turns, "")).alias("transcript"),
        sort_array(
            collect_list(when(is_reply | col("is_last") & keep_unanswered, target))
        ).alias("targets"),
    )


def _explode_examples(transcripts: DataFrame) -> DataFrame:
    return transcripts.select(
        "conv_id", "transcript", "last", inline("targets")
    ).selectExpr(
        "conv_id",
        "n_turns",
        "left(transcript, end) AS text",
        "loss_start",
        "loss_end",
        "n_turns = last AS is_last",
    )


def expand_replies_by_size(
    conversations: DataFrame, keep_unanswered: bool = False, examples_per_task: int = 64
) -> tuple[DataFrame, DataFrame]:
    """Split the ``expand_replies`` output into short (at most ``examples_per_task`` examples) and long conversations.

    The first DataFrame stays partitioned by conversation, so grouping it by ``conv_id`` needs no shuffle.
    """
    if examples_per_task < 1:
        raise ValueError("a task needs an example")
    transcripts = _build_transcripts(conversations, keep_unanswered).withColumn(
        "last", array_max("targets.n_turns")
    )
    is_long = size("targets") > examples_per_task
    target_chunks = transform(
        sequence(lit(1), greatest(size("targets"), lit(1)), lit(examples_per_task)),
        lambda start: F.slice("targets", start, examples_per_task),
    )
    repartitioned = (
        transcripts.filter(is_long)
        .select(
            "conv_id",
            "transcript",
            "last",
            posexplode(target_chunks).alias("share", "targets"),
        )
        .withColumn("transcript", left("transcript", array_max("targets.end")))
        .repartition("conv_id", "share")
    )
    return _explode_examples(transcripts.filter(~is_long)), _explode_examples(
        repartitioned
    )


def expand_replies(
    conversations: DataFrame, keep_unanswered: bool = False, examples_per_task: int = 64
) -> DataFrame:
    """Generate one example per assistant turn, with all prior turns as context and only that reply trainable.

    Each example has ``conv_id``, ``n_turns`` (its own turn count), ``text``, ``is_last`` and a loss mask: the code
    point range [``loss_start``, ``loss_end``) covering the reply without its markers. With ``keep_unanswered``, a
    conversation that does not end in a reply gets a final example with an empty mask, so no turn is dropped.

    The last example contains the whole conversation, which must therefore fit in a row. Output size is quadratic
    in conversation length, so examples are generated in chunks of ``examples_per_task``, distributed across tasks.
    """
    short_df, long_df = expand_replies_by_size(
        conversations, keep_unanswered, examples_per_task
    )
    return short_df.union(long_df)


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation checksums from the examples, to reconcile against the source before training.

    ``n_turns`` and ``turns_sha256`` (over role, newline, text, newline for each turn) come from the last example.
    ``loss_chars`` and ``loss_sha256`` cover all trainable text in order. ``formatted_chars`` sums all example lengths.
    """

    def compute_digest(turns: Column) -> Column:
        lines = transform(
            turns, lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
        )
        return struct(
            size(turns).cast("long").alias("n_turns"),
            sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        )

    turns_digest = when(col("is_last"), bind(parse_turns(col("text")), compute_digest))
    replies = sort_array(collect_list(struct("n_turns", "reply")))["reply"]
    return (
        examples.withColumns(
            {
                "turns": turns_digest,
                "reply": extract_trainable_text(),
                "size": length("text"),
            }
        )
        .groupBy("conv_id")
        .agg(
            F.max("turns").alias("turns"),
            array_join(replies, "").alias("trained"),
            F.sum("size").alias("formatted_chars"),
            count("*").alias("n_examples"),
        )
        .select(
            "conv_id",
            "turns.*",
            length("trained").cast("long").alias("loss_chars"),
            sha2("trained", 256).alias("loss_sha256"),
            "formatted_chars",
            "n_examples",
        )
    )


def audit_formatting(
    conversations: DataFrame, examples_per_task: int = 64
) -> DataFrame:
    """Expand all turns into examples and run ``audit_examples``. Only long conversations need extra shuffles."""
    short_df, long_df = expand_replies_by_size(conversations, True, examples_per_task)
    return audit_examples(short_df).union(audit_examples(long_df))
