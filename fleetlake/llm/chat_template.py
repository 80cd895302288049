r"""Format chat turns as training text with a loss mask, using a losslessly reversible template.

Each turn consists of ``<|im_start|>``, the role, a newline, the text, ``<|im_end|>`` and a newline.
Text is escaped by inserting a backslash after every ``<`` followed by ``|`` or ``\``, so it cannot
inject a special token such as ``<|endoftext|>`` or forge a turn. Roles are percent-encoded for the
same reason.
"""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    arrow_udf,
    coalesce,
    concat,
    instr,
    left,
    length,
    lit,
    replace,
    split,
    struct,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from fleetlake.llm.rows import pack_rows, unpack_rows

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def with_formatted_chat(
    chats_df: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """Add or replace ``formatted`` (the rendered ``turns``) and ``loss_spans`` (its loss mask).

    The mask has one span for the text of each ``trained_role`` turn, given as code point offsets
    from ``start`` to ``end`` (exclusive). A null role or text becomes an empty string. An empty
    ``turns`` array produces empty text, and a null one produces nulls. Preserves all rows,
    including duplicates, and does not shuffle.
    """

    def render_turn(turn: Column) -> Column:
        role, text = (coalesce(turn[name], lit("")) for name in ("role", "text"))
        return struct(
            concat(lit(TURN_START), url_encode(role), lit("\n")).alias("opening"),
            escape(text).alias("text"),
            (role == trained_role).alias("trained"),
        )

    def build_loss_span(turn: Column, turn_end_offset: Column) -> Column:
        end = turn_end_offset - len(TURN_END)
        span = struct((end - length(turn.text)).alias("start"), end.alias("end"))
        return when(turn.trained, span)

    end_marker = lit(TURN_END)
    formatted_turns = transform(
        "turns", lambda turn: concat(turn.opening, turn.text, end_marker)
    )
    running_totals_udf = arrow_udf(_running_totals, "array<long>")
    formatted_df = (
        pack_rows(chats_df, turns=transform("turns", render_turn))
        .withColumn(
            "ends",
            running_totals_udf(transform(formatted_turns, lambda turn: length(turn))),
        )
        .withColumn("formatted", array_join(formatted_turns, ""))
        .withColumn(
            "loss_spans", array_compact(zip_with("turns", "ends", build_loss_span))
        )
    )
    return unpack_rows(formatted_df, "formatted", "loss_spans")


def parse_turns(formatted: Column | str) -> Column:
    """Parse formatted chat text back into an array of turns."""

    def parse_turn(turn: Column) -> Column:
        newline_pos = instr(turn, "\n")
        text = turn.substr(newline_pos + 1, length(turn) - newline_pos - len(TURN_END))
        role = url_decode(left(turn, newline_pos - 1))
        return struct(role.alias("role"), unescape(text).alias("text"))

    turns = split(formatted, rf"\Q{TURN_START}\E")
    return transform(F.filter(turns, lambda turn: turn != ""), parse_turn)


def extract_loss_span_texts(
    formatted: Column | str, loss_spans: Column | str
) -> Column:
    """Return the substring for each loss span, without unescaping it."""
    return arrow_udf(_slice_spans, "array<string>")(formatted, loss_spans)


def escape(text: Column) -> Column:
    return replace(replace(text, lit("<\\"), lit("<\\\\")), lit("<|"), lit("<\\|"))


def unescape(text: Column) -> Column:
    return replace(text, lit("<\\"), lit("<"))


# These two run as Arrow UDFs because the SQL equivalents are quadratic in the number of turns.


def _running_totals(lengths: pa.Array) -> pa.Array:
    totals = [row and list(accumulate(row)) for row in lengths.to_pylist()]
    return pa.array(totals, pa.list_(pa.int64()))


def _slice_spans(texts: pa.Array, masks: pa.Array) -> pa.Array:
    span_texts = [
        spans and [text[span["start"] : span["end"]] for span in spans]
        for text, spans in zip(texts.to_pylist(), masks.to_pylist(), strict=True)
    ]
    return pa.array(span_texts, pa.list_(pa.string()))
