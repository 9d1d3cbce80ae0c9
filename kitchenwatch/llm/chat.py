"""Chat formatting by prefix-target expansion, using only built-in DataFrame functions.

Each assistant turn becomes one training example: all preceding turns are the context, and only
its text contributes to the loss. A turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``.

Text is escaped to prevent turn delimiter injection: a backslash is inserted between any ``<`` and
``|`` separated by zero or more backslashes. Escaping is reversible and leaves other text unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    length,
    lit,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from kitchenwatch.runtime import task_count

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Output size is quadratic in conversation length, so the examples of a long conversation are
# distributed across tasks in batches of this size.
EXAMPLES_PER_BATCH = 16


def expand_replies(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    trainable_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one training example for each turn with the ``trainable_role``.

    Returns ``conversation_col``, ``example`` (zero-based), ``is_last``, ``n_turns``, the formatted
    ``text``, and the loss mask as ``loss_start`` (zero-based) and ``loss_chars``, in code points.
    Turns after the last reply are dropped. With ``keep_unanswered`` they go in a final example
    with an empty mask, so the last example always contains the full conversation.

    Turns are sorted by ``order_col`` (nulls last), then role and text; duplicate rows are kept.
    A null role or text is treated as empty, and rows with a null ``conversation_col`` form one
    conversation. Other columns are ignored. Each example is a single string, so a conversation
    must fit in one row.
    """
    turn = struct(
        col(order_col).isNull().alias("is_unordered"),
        col(order_col).alias("order"),
        coalesce(role_col, lit("")).alias("role"),
        coalesce(text_col, lit("")).alias("text"),
    )
    num_turns = size("turns")

    def get_example_end(current_turn: Column, index: Column) -> Column:
        include_final_turn = lit(keep_unanswered) & (index + 1 == num_turns)
        return when(
            (current_turn["role"] == trainable_role) | include_final_turn, index + 1
        )

    conversations = (
        turns.select(col(conversation_col).alias("id"), turn.alias("turn"))
        .groupBy("id")
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .select(
            "id",
            transform("turns", _escape_turn).alias("escaped"),
            array_compact(transform("turns", get_example_end)).alias("ends"),
        )
    )
    is_short = size("ends") <= EXAMPLES_PER_BATCH
    batch_starts = sequence(lit(0), size("ends") - 1, lit(EXAMPLES_PER_BATCH))
    batches = (
        conversations.where(~is_short)
        .withColumn("first", explode(batch_starts))
        .repartition(task_count(turns.sparkSession), "id", "first")
        .unionByName(conversations.where(is_short).withColumn("first", lit(0)))
    )
    example_ends = posexplode(F.slice("ends", col("first") + 1, EXAMPLES_PER_BATCH))
    prefixes = batches.select("*", example_ends.alias("place", "n_turns")).select(
        "id",
        (col("first") + col("place")).alias("example"),
        (col("n_turns") == element_at("ends", -1)).alias("is_last"),
        "n_turns",
        array_join(transform(F.slice("escaped", 1, "n_turns"), _render_turn), "").alias(
            "text"
        ),
        element_at("escaped", col("n_turns")).alias("last"),
    )
    is_reply = col("last.role") == _escape_role(lit(trainable_role))
    loss_chars = when(is_reply, length("last.text")).otherwise(0)
    return prefixes.select(
        col("id").alias(conversation_col),
        "example",
        "is_last",
        "n_turns",
        "text",
        (length("text") - len(TURN_END) - loss_chars).alias("loss_start"),
        loss_chars.alias("loss_chars"),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted example back into each turn's original ``role`` and ``text``."""
    bodies = split(formatted, rf"\Q{TURN_START}\E")

    def parse_turn(body: Column) -> Column:
        role = substring_index(body, "\n", 1)
        text_length = length(body) - length(role) - 1 - len(TURN_END)
        text = unescape(substring(body, length(role) + 2, text_length))
        return struct(_unescape_role(role).alias("role"), text.alias("text"))

    return transform(F.slice(bodies, 2, size(bodies)), parse_turn)


def reconstruct_conversations(
    examples: DataFrame, conversation_col: str = "conv_id"
) -> DataFrame:
    """Reconstruct conversations from formatted examples, for auditing against the source.

    Returns ``conversation_col``, the ``turns`` and ``formatted_chars`` of the last example,
    ``trained_text`` (all loss mask spans in order), ``n_examples`` and total ``expanded_chars``.
    """
    loss_span = substring("text", col("loss_start") + 1, col("loss_chars"))
    excerpts = examples.select(
        conversation_col,
        struct("example", unescape(loss_span).alias("text")).alias("reply"),
        when(col("is_last"), col("text")).alias("whole"),
        length("text").alias("chars"),
    )
    aggregated = excerpts.groupBy(conversation_col).agg(
        F.max("whole").alias("whole"),
        array_join(sort_array(collect_list("reply"))["text"], "").alias("trained_text"),
        count("*").alias("n_examples"),
        F.sum("chars").alias("expanded_chars"),
    )
    derived_cols = {
        "turns": parse_turns("whole"),
        "formatted_chars": length("whole").cast("bigint"),
    }
    return aggregated.withColumns(derived_cols).drop("whole")


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """Escape a role and percent-encode its newlines, since a newline terminates the role."""
    return replace(replace(escape(role), lit("%"), lit("%25")), lit("\n"), lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(replace(replace(role, lit("%0A"), lit("\n")), lit("%25"), lit("%")))


def _escape_turn(turn: Column) -> Column:
    return struct(
        _escape_role(turn["role"]).alias("role"), escape(turn["text"]).alias("text")
    )


def _render_turn(turn: Column) -> Column:
    return concat(lit(TURN_START), turn["role"], lit("\n"), turn["text"], lit(TURN_END))
