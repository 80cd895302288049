"""Normalize chat records of different layouts to a list of turns using schema fingerprinting.

A record's fingerprint is a hash of its nested field paths, such as ``messages[].role``. It ignores
values and field order, so a dataset has few distinct fingerprints. Each resolves to a layout: a
declarative mapping from fields to turns. To support another dataset, add a layout.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_list, lit, sort_array, struct
from xxhash import xxh64_hexdigest

from fleetlake.llm.batches import decode_utf8, map_texts, per_worker
from fleetlake.llm.rows import pack_rows, unpack_rows

TURNS_SCHEMA = "array<struct<role string, text string>>"
MAX_CACHED_FINGERPRINTS = 100_000
_CONVERTED_SCHEMA = f"struct<fingerprint string, layout string, turns {TURNS_SCHEMA}>"
_TURNS = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_CONVERTED = pa.struct(
    {"fingerprint": pa.string(), "layout": pa.string(), "turns": _TURNS}
)


@dataclass(frozen=True)
class Turn:
    """A rule that reads one turn with a fixed role from the field named by ``text``.

    The ``extra`` field, if any, is appended after a blank line. An optional turn is skipped if its
    text is missing or empty.
    """

    role: str
    text: str
    extra: str | None = None
    optional: bool = False

    def required_paths(self) -> set[str]:
        return set() if self.optional else {self.text}

    def read(self, record: dict) -> Iterator[tuple[str, str]]:
        paths = filter(None, (self.text, self.extra))
        text = "\n\n".join(filter(None, (_text_at(record, path) for path in paths)))
        if text or not self.optional:
            yield self.role, text


@dataclass(frozen=True)
class Messages:
    """A rule that reads one turn from each element of a message list.

    Message content is either a string or a list of parts with a ``text`` field.
    """

    items: str
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> set[str]:
        return {f"{self.items}[].{self.role}", f"{self.items}[].{self.text}"}

    def read(self, record: dict) -> Iterator[tuple[str, str]]:
        for message in _values_at(record, f"{self.items}[]"):
            role = _text_at(message, self.role)
            text = _text_at(message, self.text) or _text_at(
                message, f"{self.text}[].text"
            )
            yield self.role_names.get(role, role), text


Layouts = Mapping[str, Sequence[Turn | Messages]]

_SYSTEM = Turn("system", "system", optional=True)
# Field mappings for common public dataset formats. The first matching layout is used.
LAYOUTS: Layouts = {
    "messages": (_SYSTEM, Messages("messages", "role", "content")),
    "speakers": (
        _SYSTEM,
        Messages(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ),
    "turns": (Messages("turns", "role", "text"),),
    "instruction": (
        _SYSTEM,
        Turn("user", "instruction", "input"),
        Turn("assistant", "output"),
    ),
    "context": (
        _SYSTEM,
        Turn("user", "instruction", "context"),
        Turn("assistant", "response"),
    ),
    "completion": (_SYSTEM, Turn("user", "prompt"), Turn("assistant", "completion")),
    "response": (_SYSTEM, Turn("user", "prompt"), Turn("assistant", "response")),
    "question": (_SYSTEM, Turn("user", "question"), Turn("assistant", "answer")),
}


def collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate ``role`` and ``text`` into a ``turns`` array per ``conv_id``, ordered by ``turn``.

    Null turn numbers sort last, ties are broken by role and text, and duplicate rows are kept. A
    null role or text becomes an empty string, and null IDs form one group. A conversation is a
    single training example, so it must fit in one row.
    """
    message_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    sortable_turn = struct(
        col("turn").isNull(), "turn", struct(*message_cols).alias("said")
    )
    return df.groupBy("conv_id").agg(
        sort_array(collect_list(sortable_turn)).said.alias("turns")
    )


def with_canonical_turns(
    records_df: DataFrame,
    layouts: Layouts = LAYOUTS,
    pinned: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add or replace ``fingerprint``, ``layout`` and ``turns`` by parsing the JSON in ``record``.

    ``pinned`` overrides the layout for specific fingerprints. Other records use the first layout
    whose required fields are present; extra fields are ignored. If no layout matches, ``layout``
    and ``turns`` are null. For a null, empty or malformed record, ``fingerprint`` is also null. A
    null role or text becomes an empty string. Preserves all rows, including duplicates, and does
    not shuffle.
    """
    if unknown_layouts := set((pinned or {}).values()) - set(layouts):
        raise ValueError(
            f"fingerprints are pinned to unknown layouts: {sorted(unknown_layouts)}"
        )
    get_converter = per_worker(
        records_df.sparkSession, partial(ChatRecordConverter, layouts, pinned or {})
    )

    def convert_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(get_converter().convert, decode_utf8(texts)), _CONVERTED)

    packed_df = pack_rows(
        records_df, converted=map_texts("record", convert_batch, _CONVERTED_SCHEMA)
    )
    return unpack_rows(packed_df.select("row", "converted.*"), *_CONVERTED.names)


class ChatRecordConverter:
    """Converts JSON records to turns, caching the resolved layout for each fingerprint."""

    def __init__(self, layouts: Layouts, pinned: Mapping[str, str]):
        self._layouts, self._pinned = layouts, pinned
        self._layout_of = dict(pinned)

    def convert(
        self, text: str
    ) -> tuple[str | None, str | None, list[tuple[str, str]] | None]:
        try:
            record = json.loads(text, parse_int=str, parse_float=str)
            paths = set(field_paths(record))
        except (ValueError, RecursionError):
            return None, None, None
        fingerprint = xxh64_hexdigest(json.dumps(sorted(paths)).encode())
        if fingerprint not in self._layout_of:
            if len(self._layout_of) > MAX_CACHED_FINGERPRINTS:
                self._layout_of = dict(self._pinned)
            self._layout_of[fingerprint] = self._first_fit(paths)
        layout = self._layout_of[fingerprint]
        if layout is None:
            return fingerprint, None, None
        turns = [turn for rule in self._layouts[layout] for turn in rule.read(record)]
        return fingerprint, layout, turns

    def _first_fit(self, paths: set[str]) -> str | None:
        for name, rules in self._layouts.items():
            if all(rule.required_paths() <= paths for rule in rules):
                return name
        return None


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """Yield the path of every field in a JSON value, using ``[]`` for list elements."""
    if isinstance(value, list):
        for element in value:
            yield from field_paths(element, f"{path}[]")
    elif isinstance(value, dict):
        for name, child in value.items():
            child_path = f"{path}.{name}" if path else name
            yield child_path
            yield from field_paths(child, child_path)


def _values_at(value: object, path: str) -> list:
    values = [value]
    for segment in path.replace("[]", ".[]").split("."):
        if segment == "[]":
            values = [
                element
                for parent in values
                if isinstance(parent, list)
                for element in parent
            ]
        else:
            values = [
                parent.get(segment) for parent in values if isinstance(parent, dict)
            ]
    return values


def _text_at(value: object, path: str) -> str:
    """Join the scalar values at ``path`` with newlines.

    Unpaired surrogates, which JSON allows, are replaced with "?".
    """
    values = (
        json.dumps(v) if isinstance(v, bool) else v for v in _values_at(value, path)
    )
    return (
        "\n".join(v for v in values if isinstance(v, str))
        .encode(errors="replace")
        .decode()
    )
