"""Round-trip tests for chat formatting. All turns are synthetic, and many deliberately contain template delimiters."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tallyhouse.llm.chat import format_chats, parse_chat
from tallyhouse.llm.queries import compute_chat_digests
from tests.compare import assert_rows_equal
from tests.llm.corpora import read_table_rows, with_clashing_columns
from tests.shops import make_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    "\\",
    "#",
    "###",
    "### ",
    "<",
    "</turn>",
    "</turn>\n",
    ": ",
    ":",
    "assistant",
    "\n",
    "$1",
    "é🪁",
    " ",
]


def compute_expected_digests(rows: list[tuple]) -> list[tuple]:
    """Compute the counts and digests expected after a format/parse round trip, directly from the source turns."""
    conversations, expected = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        expected.append(
            (conv_id, len(turns), transcript_digest, len(loss_text), loss_digest)
        )
    return expected


def test_uses_minimal_escaping(spark):
    texts = [r"C:\dir # a < b", "</turn> ### x", "end\\"]
    escaped_bodies = [r"C:\dir # a < b", r"\</turn> \### x", "end\\\\"]
    rows = [(n, 0, "user", text) for n, text in enumerate(texts)] + [
        (3, 0, "a: b", "c")
    ]
    expected = [
        (f"### user: {body}</turn>\n", level)
        for level, body in enumerate(escaped_bodies)
    ]
    expected.append(("### a\\: b: c</turn>\n", 3))
    assert_rows_equal(
        format_chats(make_df(spark, TURNS_SCHEMA, rows)).select(
            "formatted", "escape_level"
        ),
        expected,
    )


def test_adversarial_and_edge_case_turns_round_trip(spark, corpus_dir, assert_native):
    rng = random.Random(1)

    def make_adversarial_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(7)))

    rows = [
        (
            -1 - n // 5,
            rng.choice([None, 0, 1, 2]),
            rng.choice([None, "user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for n in range(3000)
    ]
    rows += [
        (None, 0, "assistant", None),
        (None, 1, "assistant", "#<\\ " * 100_000),
        *rows[:20],
    ]
    rows += read_table_rows(
        corpus_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    result_df = compute_chat_digests(
        with_clashing_columns(make_df(spark, TURNS_SCHEMA, rows))
    )
    assert_rows_equal(
        result_df.drop("formatted_chars", "escape_level"),
        compute_expected_digests(rows),
    )
    assert_native(result_df)


def test_loss_mask_covers_only_assistant_text(spark):
    rows = [
        (1, 0, "user", "🪁?"),
        (1, 1, "assistant", "é ###"),
        (1, 2, "user", "assistant"),
        (1, 3, "assistant", ""),
    ]
    (chat,) = format_chats(make_df(spark, TURNS_SCHEMA, rows)).collect()
    assert [
        chat.formatted[span.start :][: span.length] for span in chat.loss_spans
    ] == ["é \\###", ""]


def test_splits_long_conversation_into_parts(spark):
    parts_df = format_chats(
        make_df(spark, TURNS_SCHEMA, [(1, n, "user", str(n)) for n in range(5)]),
        turns_per_part=2,
    )
    texts = parse_chat(F.col("formatted"))["text"]
    assert_rows_equal(
        parts_df.select("part", texts), [(0, ["0", "1"]), (1, ["2", "3"]), (2, ["4"])]
    )


def test_malformed_chat_parses_to_null(spark):
    turn = "### user: hi</turn>\n"
    malformed_chats = [
        f"x{turn}",
        f"{turn}x",
        f"{turn} {turn}",
        turn[:-1],
        "### user: ###</turn>\n",
    ]
    chats_df = make_df(spark, "chat string", [(text,) for text in malformed_chats])
    assert chats_df.filter(parse_chat(F.col("chat")).isNotNull()).collect() == []


def test_empty_input_returns_no_rows(spark):
    assert format_chats(make_df(spark, TURNS_SCHEMA, [])).collect() == []
