"""Chat formatting using only native Spark expressions.

A message has the form ``<|im_start|>role\\ntext<|im_end|>\\n``. Consecutive turns with the same role are
merged into one message, separated by ``<|im_sep|>``. Roles and texts are escaped by inserting a backslash
after every ``<`` that precedes ``|`` or a backslash, so content cannot be mistaken for a marker and every
turn round-trips exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    length,
    lit,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from txnrisk.functions.numbers import floor_div
from txnrisk.llm.documents import sanitize_text
from txnrisk.operators.running import RunningAggregate, with_running_aggregates

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
LINE_BREAK = "<|im_br|>"
MAX_PART_CHARS = 1 << 20
MAX_PART_TURNS = 1 << 10

_MESSAGES_SCHEMA = "array<struct<role: string, texts: array<string>>>"
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def format_conversations(
    turns_df: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    max_part_chars: int = MAX_PART_CHARS,
    max_part_turns: int = MAX_PART_TURNS,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``conv_id``, ``part``, ``text``, ``loss_spans``.

    Loss spans cover the texts of ``trained_roles``, as zero-based, end-exclusive code point offsets. A
    conversation that exceeds either limit is split at turn boundaries into rows with increasing ``part``, so
    no task has to hold all of it in memory. The parts concatenate to exactly the unsplit text, so a part may
    start mid-message; ``continued_role`` is then that message's role, and null otherwise.

    A null role or text is treated as empty. Null ``turn`` values sort first, ties are broken by role and then
    text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation.
    """
    order_cols = ["turn", "role", "text"]
    sanitized_df = turns_df.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    total_aggs = {
        "chars": RunningAggregate(F.sum, length("text")),
        "turns": RunningAggregate(F.sum, lit(1)),
    }
    previous_turn_agg = {"previous": RunningAggregate(F.max, struct(*order_cols))}
    running_df = with_running_aggregates(
        sanitized_df,
        ["conv_id"],
        order_cols,
        total_aggs | previous_turn_agg,
        include_current=False,
    )

    def compute_part_index(preceding_chars: Column, preceding_turns: Column) -> Column:
        return coalesce(
            floor_div(preceding_chars, max_part_chars)
            + floor_div(preceding_turns, max_part_turns),
            lit(0),
        )

    current_part = compute_part_index(col("chars"), col("turns"))
    previous_part = compute_part_index(
        col("chars") - length("previous.text"), col("turns") - 1
    )
    continues_message = (current_part != previous_part) & (
        col("previous.role") == col("role")
    )
    # A turn that continues a message across a split is also emitted to the previous part, so that part omits the end marker.
    target_part = explode(
        when(continues_message, array(current_part, previous_part)).otherwise(
            array(current_part)
        )
    )
    is_current_part = col("part") == current_part
    grouped = running_df.withColumn("part", target_part).groupBy("conv_id", "part")
    parts_df = grouped.agg(
        _merge_consecutive_turns(
            sort_array(collect_list(when(is_current_part, struct(*order_cols))))
        ).alias("messages"),
        F.max(when(is_current_part & continues_message, col("role"))).alias(
            "continued_role"
        ),
        bool_or(~is_current_part).alias("ends_open"),
    )
    starts_mid_message = col("continued_role").isNotNull()
    formatted_df = parts_df.withColumn(
        "turns",
        _add_turn_markers(col("messages"), starts_mid_message, col("ends_open")),
    )
    text = array_join(
        transform(
            "turns", lambda turn: concat(turn["head"], turn["body"], turn["tail"])
        ),
        "",
    )
    spans = _compute_loss_spans(col("turns"), trained_roles)
    return formatted_df.select(
        "conv_id",
        "part",
        text.alias("text"),
        spans.alias("loss_spans"),
        "continued_role",
    )


def parse_turns(text: Column, continued_role: Column | None = None) -> Column:
    """Parse formatted text into an array of turns, each a struct of ``role`` and ``text``.

    A part that starts mid-message omits that message's role, so it is null unless ``continued_role`` is provided.
    """

    def split_turns(role: Column, content: Column) -> Column:
        texts = _split_on_literal(content, SEPARATOR)
        return transform(
            texts, lambda body: struct(role.alias("role"), unescape(body).alias("text"))
        )

    def parse_with_header(header_and_content: Column) -> Column:
        role = unescape(
            replace(
                substr(header_and_content[0], lit(len(START) + 1)),
                lit(LINE_BREAK),
                lit("\n"),
            )
        )
        return split_turns(role, header_and_content[1])

    def parse_message(message: Column) -> Column:
        continued_turns = split_turns(
            lit(continued_role).cast("string"), substr(message, lit(len(SEPARATOR) + 1))
        )
        new_message_turns = transform(
            array(split(message, "\n", 2)), parse_with_header
        )[0]
        return when(message.startswith(SEPARATOR), continued_turns).otherwise(
            new_message_turns
        )

    return flatten(
        transform(
            F.filter(_split_on_literal(text, END), lambda message: message != ""),
            parse_message,
        )
    )


def extract_trained_text(text: Column, loss_spans: Column) -> Column:
    """Unescape the text covered by the loss spans and concatenate it without a separator."""
    bodies = transform(
        loss_spans,
        lambda span: unescape(
            text.substr(span["start"] + 1, span["end"] - span["start"])
        ),
    )
    return array_join(bodies, "")


def escape(text: Column) -> Column:
    """Escape text so that it contains no ``<|``."""
    return replace(replace(text, lit("<\\"), lit("<\\\\")), lit("<|"), lit("<\\|"))


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return replace(text, lit("<\\"), lit("<"))


def _split_on_literal(text: Column, delimiter: str) -> Column:
    return split(text, rf"\Q{delimiter}\E")


def _merge_consecutive_turns(turns: Column) -> Column:
    def merge_turn(messages: Column, turn: Column) -> Column:
        last_message = try_element_at(messages, lit(-1))
        merged_message = last_message.withField(
            "texts", array_append(last_message["texts"], turn["text"])
        )
        new_message = struct(
            turn["role"].alias("role"), array(turn["text"]).alias("texts")
        )
        updated_messages = array_append(
            F.slice(messages, 1, size(messages) - 1), merged_message
        )
        return when(last_message["role"] == turn["role"], updated_messages).otherwise(
            array_append(messages, new_message)
        )

    return aggregate(turns, array().cast(_MESSAGES_SCHEMA), merge_turn)


def _add_turn_markers(
    messages: Column, starts_mid_message: Column, ends_mid_message: Column
) -> Column:
    """Return each turn's ``role`` and escaped ``body``, with its ``head`` and ``tail`` markers.

    ``starts_mid_message`` means the first message starts in an earlier part; ``ends_mid_message`` means the
    last message ends in a later part.
    """

    def format_message(message: Column, message_index: Column) -> Column:
        has_start = ~starts_mid_message | (message_index > 0)
        has_end = ~ends_mid_message | (message_index < size(messages) - 1)
        role_line = replace(escape(message["role"]), lit("\n"), lit(LINE_BREAK))
        header = concat(lit(START), role_line, lit("\n"))

        def format_turn(text: Column, turn_index: Column) -> Column:
            return struct(
                message["role"].alias("role"),
                when(has_start & (turn_index == 0), header)
                .otherwise(SEPARATOR)
                .alias("head"),
                escape(text).alias("body"),
                when(has_end & (turn_index == size(message["texts"]) - 1), END)
                .otherwise("")
                .alias("tail"),
            )

        return transform(message["texts"], format_turn)

    return flatten(transform(messages, format_message))


def _compute_loss_spans(turns: Column, trained_roles: Sequence[str]) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["chars"] + length(turn["head"])
        end = start + length(turn["body"])
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"].isin(*trained_roles), extended_spans).otherwise(
            acc["spans"]
        )
        return struct((end + length(turn["tail"])).alias("chars"), spans.alias("spans"))

    return aggregate(
        turns,
        struct(lit(0).alias("chars"), array().cast(_SPANS_SCHEMA).alias("spans")),
        accumulate_spans,
    )["spans"]
