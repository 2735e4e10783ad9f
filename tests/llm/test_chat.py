import random
import re
from collections import Counter
from hashlib import sha256

from pyspark.sql.functions import col

from cartlake.llm import chat
from cartlake.sources.tables import create_local_dataframe
from tests.llm.support import collect_row_counts
from tests.support import evaluate_expression, get_executed_plan, read_parquet_rows

CONVERSATION_SCHEMA = "conv_id long, turn long, role string, text string"

# All of these turns are synthetic test data.
EDGE_CASE_TURNS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"),
    (1, 1, "assistant", "<\\/s> [ANS] é😀 ["),
    (1, 2, "user", "unanswered"),
    (2, None, "assistant", "last"),
    (2, 0, None, None),
    (2, 1, "assistant", None),
    (2, 1, "[TEXT]tool", "x"),
    (3, 0, "assistant", "twice"),
    (3, 0, "assistant", "twice"),
    (None, 0, "user", "nobody's"),
    (4, 0, "user", "long " * 100_000),
    *((5, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(300)),
]


def expected_audit(rows) -> Counter:
    expected = Counter()
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for key, turn, role, text in rows
            if key == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
        replies = "".join(text for _, _, role, text in turns if role == "assistant")
        turns_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, replies)
        )
        expected[conv_id, len(turns), turns_digest, len(replies), loss_digest] += 1
    return expected


def test_creates_one_example_per_reply_with_full_history(spark):
    turns = [("system", "Be brief."), ("user", "Hé"), ("assistant", "Yo")]
    turns += [("user", "?"), ("assistant", "</s>"), ("user", "")]
    conversations_df = create_local_dataframe(
        spark,
        [(1, n, *turn) for n, turn in enumerate(turns)][::-1],
        CONVERSATION_SCHEMA,
    )
    first_example = "<s>[SYS]Be brief.[/SYS][INST]Hé[/INST][ANS]Yo</s>"
    rows = chat.expand_replies(conversations_df).orderBy("n_turns").collect()
    assert [
        (row.n_turns, row.text, row.text[row.loss_start : row.loss_end]) for row in rows
    ] == [
        (3, first_example, "Yo"),
        (5, first_example + "[INST]?[/INST][ANS]<\\/s></s>", "<\\/s>"),
    ]


def test_escaping_round_trips_and_leaves_no_special_tokens(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "[",
        "\\",
        "/",
        "s>",
        "INST]",
        "</s>",
        "[ANS]",
        "[TEXT]",
        "[/ROLE]",
        "$1",
        "\n",
    ]
    texts = {
        "".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(3_000)
    } | {"a[0] < b\\n"}
    escaped = evaluate_expression(spark, chat.escape(col("value")), texts)
    assert escaped["a[0] < b\\n"] == "a[0] < b\\n"
    assert not any(
        re.search(r"</?s>|\[/?(INST|ROLE)\]|\[(ANS|TEXT)\]", text)
        for text in escaped.values()
    )
    assert evaluate_expression(
        spark, chat.unescape(chat.escape(col("value"))), texts
    ) == {text: text for text in texts}


def test_stored_and_edge_case_conversations_round_trip_without_python_udfs(
    spark, data_dir
):
    source_rows = read_parquet_rows(data_dir, "conversations")
    rows = [
        (row["conv_id"] + 10, row["turn"], row["role"], row["text"])
        for row in source_rows
    ]
    conversations_df = create_local_dataframe(
        spark, rows + EDGE_CASE_TURNS, CONVERSATION_SCHEMA
    ).selectExpr("*", "1 AS piece", "2 AS n_turns")
    audit_df = chat.audit_examples(
        chat.expand_replies(conversations_df.repartition(5), True, examples_per_task=3)
    )
    assert collect_row_counts(
        audit_df.drop("formatted_chars", "n_examples")
    ) == expected_audit(rows + EDGE_CASE_TURNS)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(audit_df))
    assert collect_row_counts(
        chat.audit_formatting(conversations_df)
    ) == collect_row_counts(audit_df)


def test_short_conversations_are_expanded_and_audited_with_one_shuffle(spark):
    short_df, long_df = chat.expand_replies_by_size(
        create_local_dataframe(spark, EDGE_CASE_TURNS, CONVERSATION_SCHEMA),
        examples_per_task=2,
    )
    assert collect_row_counts(short_df, "conv_id") == {
        (1,): 1,
        (2,): 2,
        (3,): 2,
    } and collect_row_counts(long_df, "conv_id") == {(5,): 150}
    assert get_executed_plan(chat.audit_examples(short_df)).count("Exchange") == 1


def test_handles_empty_input(spark):
    assert (
        chat.audit_examples(
            chat.expand_replies(create_local_dataframe(spark, [], CONVERSATION_SCHEMA))
        ).collect()
        == []
    )
