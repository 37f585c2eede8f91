r"""Chat formatting with a guaranteed round trip: the output always parses back into the original conversation.

``parse_chat`` reads this grammar from left to right without backtracking::

    chat = turn*
    turn = "### " role ": " body "</turn>" newline

In a role or body, a backslash escapes any of ``\ # < :`` and is otherwise literal. Neither may contain the unescaped
delimiters ``###`` and ``</turn>``, and a role may not contain an unescaped colon.

Each turn is first rendered without escaping and parsed back. On a mismatch, the escape level is raised until the
round trip is exact, so ordinary text, including code with backslashes, is mostly left unchanged.
Everything is implemented with the DataFrame API.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import let, coalesce_empty

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"

_ESCAPE = r"\\([\\#<:])"
# Possessive quantifiers keep no backtracking state, so text of any length parses in constant stack space.
_ROLE = r"(?:[^\\#<:]++|\\[\\#<:]?+|#(?!##)|<(?!/turn>))*+"
_BODY = r"(?:[^\\#<]++|\\[\\#<:]?+|#(?!##)|<(?!/turn>))*+"
_TURN = rf"\G{TURN_START}({_ROLE}){ROLE_END}({_BODY}){TURN_END}"

# What each level escapes: (0) nothing, (1) delimiters, (2) delimiters and any backslash that would be parsed as
# an escape, (3) every special character.
_ESCAPE_LEVEL_PATTERNS = (
    None,
    r"#(?=##)|<(?=/turn>)",
    r"#(?=##)|<(?=/turn>)|\\(?=[\\#<:]|\z)",
    r"[\\#<:]",
)


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPE, "$1")


def parse_chat(formatted: Column) -> Column:
    """Parse a formatted chat into an array of (``role``, ``text``) structs, or null if it is malformed."""

    def build_turn(role: Column, body: Column) -> Column:
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    roles, bodies = (
        F.regexp_extract_all(formatted, F.lit(_TURN), group) for group in (1, 2)
    )
    return F.when(
        F.regexp_replace(formatted, _TURN, "") == "",
        F.zip_with(roles, bodies, build_turn),
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""

    def extract_spans(chat_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            return unescape(
                F.substring(
                    chat_bytes, span["byte_start"] + 1, span["byte_length"]
                ).cast("string")
            )

        return F.transform(loss_spans, extract_span)

    return let(formatted.cast("binary"), extract_spans)


def _render_turn(role: Column, text: Column) -> Column:
    """Render a turn as ``header``, ``body`` and ``escape_level``, using the lowest level that round-trips."""

    def try_render(level: int, pattern: str | None) -> Column:
        escaped_role, body = (
            F.regexp_replace(part, pattern, r"\\$0") if pattern else part
            for part in (role, text)
        )
        header = F.concat(F.lit(TURN_START), escaped_role, F.lit(ROLE_END))
        parsed = let(F.concat(header, body, F.lit(TURN_END)), parse_chat)
        is_lossless = parsed == F.array(
            F.struct(role.alias("role"), text.alias("text"))
        )
        rendered = F.struct(
            header.alias("header"),
            body.alias("body"),
            F.lit(level).alias("escape_level"),
        )
        return F.when(is_lossless, rendered)

    attempts = [
        try_render(level, pattern)
        for level, pattern in enumerate(_ESCAPE_LEVEL_PATTERNS)
    ]
    return F.coalesce(
        *attempts,
        F.raise_error(
            "a turn does not survive the round trip at any level of escaping"
        ),
    )


def format_chats(
    turns_df: DataFrame, loss_role: str = "assistant", turns_per_part: int | None = None
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per ``conv_id`` and ``part``.

    Each output row has the ``formatted`` chat, its maximum ``escape_level``, and ``loss_spans``: the ``start`` and
    ``length`` of the body of each ``loss_role`` turn, in both code points and UTF-8 bytes.

    By default a conversation is a single part (0) and must fit in one row. For very long conversations,
    ``turns_per_part`` starts a new part at each multiple of that turn number, and parts are spread across tasks.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. A null role or text is treated as
    empty. Duplicate rows become duplicate turns, and rows with a null ``conv_id`` form one conversation. Other
    columns are ignored, and empty input produces empty output.
    """
    part = (
        F.lit(0).cast("long")
        if turns_per_part is None
        else F.floor(F.col("turn") / turns_per_part)
    )
    content_cols = [coalesce_empty(name).alias(name) for name in ("role", "text")]
    source_df = turns_df.select("conv_id", part.alias("part"), "turn", *content_cols)
    # Render and verify turns before the shuffle. Only escaped turns keep their original text, as a tiebreaker.
    rendered_df = source_df.select(
        "*", F.inline(F.array(_render_turn(F.col("role"), F.col("text"))))
    )
    rendered_df = rendered_df.withColumn(
        "text", F.when(F.col("escape_level") > 0, F.col("text"))
    )
    rendered_df = rendered_df.repartition("conv_id", "part").withColumn(
        "whole", F.concat("header", "body", F.lit(TURN_END))
    )

    turn_order = [F.asc_nulls_last("turn"), "role", F.coalesce("text", "body")]
    turn_window = Window.partitionBy("conv_id", "part").orderBy(*turn_order)
    span_fields = []
    for prefix, length_fn in (("", F.length), ("byte_", F.octet_length)):
        turn_end = F.sum(length_fn("whole")).over(
            turn_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        start = (turn_end - len(TURN_END) - length_fn("body")).cast("int")
        span_fields += [
            start.alias(f"{prefix}start"),
            length_fn("body").alias(f"{prefix}length"),
        ]
    spans_df = rendered_df.withColumns(
        {"place": F.row_number().over(turn_window), "span": F.struct(*span_fields)}
    )

    return spans_df.groupBy("conv_id", "part").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("place", "whole")))["whole"], ""
        ).alias("formatted"),
        F.sort_array(
            F.collect_list(F.when(F.col("role") == loss_role, F.col("span")))
        ).alias("loss_spans"),
        F.max("escape_level").alias("escape_level"),
    )
