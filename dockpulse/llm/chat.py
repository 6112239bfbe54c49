"""Format conversations as training text with a loss mask, using only native Spark expressions.

Consecutive turns with the same role are merged into one message, with a separator between them::

    <turn>user<text>Hello<next>Anyone there?</turn>
    <turn>assistant<text>Yes.</turn>

Template markers in a role or text are escaped by inserting a backslash after the ``<``, even if
backslashes are already there. Nothing else is modified, so formatting is reversible and content
cannot inject template markers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.corpus import text_or_empty
from dockpulse.operators.ordering import get_max_group_size, add_group_row_number

OPEN = "<turn>"
BODY = "<text>"
NEXT = "<next>"
CLOSE = "</turn>\n"
TURNS_PER_PART = 1024

_MARKER_LOOKAHEAD = r"(?=\\*(?:turn|text|next|/turn)>)"


def escape(text: Column | str) -> Column:
    """Escape template markers in the text."""
    return F.regexp_replace(text, "<" + _MARKER_LOOKAHEAD, r"<\\")


def unescape(text: Column | str) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return F.regexp_replace(text, r"<\\" + _MARKER_LOOKAHEAD, "<")


def format_conversations(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return ``conv_id``, ``part``, ``n_messages``, the formatted ``text`` and its ``loss_spans``.

    Each span has a zero-based ``start`` and a ``length`` in code points, and covers the text of one
    turn from ``trained_roles``, excluding markers. Conversations longer than ``turns_per_part``
    turns are split into parts to bound the amount of data each task collects.

    Rows are ordered by ``turn`` (nulls last), then role and text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty, and text is never truncated. Rows with
    a null ``conv_id`` form one conversation. Empty input produces empty output.
    """
    rows = turns.select("conv_id", "turn", text_or_empty("role"), text_or_empty("text"))
    order = [F.asc_nulls_last("turn"), "role", "text"]
    ranked = add_group_row_number(
        rows, ["conv_id"], order, "place", get_max_group_size(rows, "conv_id")
    )
    turn = F.struct(
        "place",
        escape("role").alias("role"),
        escape("text").alias("text"),
        F.col("role").isin(*trained_roles).alias("trained"),
    )
    return (
        ranked.groupBy(
            "conv_id", F.expr(f"(place - 1) div {turns_per_part}").alias("part")
        )
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select("conv_id", "part", _merge_same_role(F.col("turns")).alias("messages"))
        .select(
            "conv_id",
            "part",
            F.size("messages").cast("long").alias("n_messages"),
            F.flatten(F.transform("messages", _split_into_fragments)).alias(
                "fragments"
            ),
        )
        .withColumn("text", F.array_join("fragments.text", ""))
        .withColumn("loss_spans", _compute_loss_spans(F.col("fragments")))
        .drop("fragments")
    )


def parse_turns(text: Column | str) -> Column:
    """Parse formatted text back into an array of turns, each with ``role`` and ``text``."""

    def parse_message(fields: Column) -> Column:
        role = unescape(F.substr(fields[0], F.lit(len(OPEN) + 1))).alias("role")
        texts = F.split(fields[1], NEXT)
        return F.transform(
            texts, lambda text: F.struct(role, unescape(text).alias("text"))
        )

    messages = F.array_remove(F.split(text, CLOSE), "")
    return F.flatten(
        F.transform(F.transform(messages, lambda m: F.split(m, BODY)), parse_message)
    )


def extract_loss_text(text: Column | str, spans: Column | str) -> Column:
    """Extract and unescape the text of each loss span, then concatenate the results in order."""
    span_texts = F.transform(
        spans, lambda span: F.substring(text, span.start + 1, span.length)
    )
    return F.array_join(F.transform(span_texts, unescape), "")


def _merge_same_role(turns: Column) -> Column:
    """Group turns into messages, each an array of consecutive turns with the same role."""

    def update_runs(runs: Column, role: Column) -> Column:
        last_run = F.try_element_at(runs, F.lit(-1))
        prior_runs = F.slice(runs, 1, F.size(runs) - 1)
        extended_runs = F.array_append(
            prior_runs, last_run.withField("size", last_run["size"] + 1)
        )
        start = F.coalesce(last_run["first"] + last_run["size"], F.lit(1))
        new_run = F.struct(
            role.alias("role"), start.alias("first"), F.lit(1).alias("size")
        )
        return F.when(last_run.role == role, extended_runs).otherwise(
            F.array_append(runs, new_run)
        )

    initial_runs = F.array().cast("ARRAY<STRUCT<role: STRING, first: INT, size: INT>>")
    runs = F.aggregate(turns.role, initial_runs, update_runs)
    return F.transform(runs, lambda run: F.slice(turns, run["first"], run["size"]))


def _split_into_fragments(message: Column) -> Column:
    """Split a message into ordered ``text`` fragments with a ``trained`` flag for loss masking."""

    def make_fragment(text: Column, trained: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(trained).alias("trained"))

    def format_turn(turn: Column, index: Column) -> Column:
        prefix = F.when(
            index == 0, F.concat(F.lit(OPEN), turn.role, F.lit(BODY))
        ).otherwise(NEXT)
        return F.array(make_fragment(prefix), make_fragment(turn.text, turn.trained))

    return F.concat(
        F.flatten(F.transform(message, format_turn)),
        F.array(make_fragment(F.lit(CLOSE))),
    )


def _compute_loss_spans(fragments: Column) -> Column:
    def update_state(state: Column, fragment: Column) -> Column:
        length = F.length(fragment.text)
        span = F.struct(state.at.alias("start"), length.alias("length"))
        spans = F.when(fragment.trained, F.array_append(state.spans, span)).otherwise(
            state.spans
        )
        return F.struct((state.at + length).alias("at"), spans.alias("spans"))

    initial_spans = F.array().cast("ARRAY<STRUCT<start: INT, length: INT>>")
    initial_state = F.struct(F.lit(0).alias("at"), initial_spans.alias("spans"))
    return F.aggregate(
        fragments, initial_state, update_state, lambda state: state.spans
    )
