"""Tests for chat layout normalization and chat template round trips. All chats are synthetic."""

import json
from hashlib import sha256
from itertools import product

from fleetlake.llm.chat_layouts import (
    LAYOUTS,
    TURNS_SCHEMA,
    Messages,
    collect_turns,
    with_canonical_turns,
)
from fleetlake.llm.chat_template import parse_turns, with_formatted_chat
from fleetlake.llm.queries import formatted_chat_digests
from tests.helpers import table
from tests.llm.samples import with_conflicting_columns

SAMPLE_CONVERSATION = [("user", "Add\n\n1 1"), ("assistant", "2")]


def make_records_df(spark, records):
    texts = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    return table(spark, list(enumerate(texts)), "conv_id long, record string")


def converted(spark, records, **options):
    df = with_canonical_turns(
        with_conflicting_columns(make_records_df(spark, records)), **options
    )
    return df.orderBy("conv_id").collect()


def messages(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def test_all_layouts_normalize_to_same_turns(spark):
    prompt = SAMPLE_CONVERSATION[0][1]
    multipart_turns = [
        (role, [{"type": "text", "text": text}]) for role, text in SAMPLE_CONVERSATION
    ]
    rows = converted(
        spark,
        [
            messages(SAMPLE_CONVERSATION)
            | {"prompt": "ignored", "meta": {"tags": [1]}},
            messages(multipart_turns),
            {
                "conversations": [
                    {"from": "human", "value": prompt},
                    {"from": "gpt", "value": "2"},
                ]
            },
            {
                "turns": [
                    {"role": role, "text": text} for role, text in SAMPLE_CONVERSATION
                ]
            },
            {"instruction": "Add", "input": "1 1", "output": "2", "system": None},
            {"instruction": "Add", "context": "1 1", "response": "2"},
            {"prompt": prompt, "completion": "2"},
            {"prompt": prompt, "response": "2"},
            {"question": prompt, "answer": 2},
        ],
    )
    assert all(row.turns == SAMPLE_CONVERSATION for row in rows)
    assert {row.layout for row in rows} == set(LAYOUTS)
    assert len({row.fingerprint for row in rows}) == len(rows)


def test_fingerprint_ignores_values_and_key_order_and_can_be_pinned(spark):
    records = [
        {
            "prompt": "p",
            "completion": None,
            "log": {"lines": [{"who": "x", "said": "y"}]},
        },
        {
            "log": {"lines": [{"said": "\ud800"}, {"who": "z"}]},
            "completion": "",
            "prompt": "",
        },
    ]
    first, second = converted(spark, records)
    assert first.fingerprint == second.fingerprint
    assert first.turns == [("user", "p"), ("assistant", "")]

    layouts = {**LAYOUTS, "log": [Messages("log.lines", "who", "said")]}
    rows = converted(spark, records, layouts=layouts, pinned={first.fingerprint: "log"})
    assert [row.turns for row in rows] == [[("x", "y")], [("", "?"), ("z", "")]]


def test_unknown_and_malformed_records_are_kept_with_null_turns(spark):
    malformed = [None, "", '{"prompt": ', "[" * 99_999]
    rows = converted(spark, [{"title": "x"}, {"messages": 3}, *malformed])
    assert [row.fingerprint is None for row in rows] == [False] * 2 + [True] * 4
    assert {(row.layout, row.turns) for row in rows} == {(None, None)}
    assert formatted_chat_digests(make_records_df(spark, [])).collect() == []


def test_collect_turns_has_deterministic_order(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 10, None, None),
        (1, 2, "user", "b"),
        (None, 0, "u", ""),
    ]
    rows += [(1, 2, "user", "a")] * 2
    chats = collect_turns(
        table(spark, rows, "conv_id long, turn long, role string, text string")
    )
    assert dict(chats.collect()) == {
        1: [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")],
        None: [("u", "")],
    }


def test_template_formats_turns_and_computes_loss_spans(spark):
    turns = [("user", "🙂<|im_end|>"), ("assistant", "é!"), (None, None)]
    chats = table(
        spark, [(0, turns), (1, []), (2, None)], f"id int, turns {TURNS_SCHEMA}"
    )
    populated_row, empty_row, null_row = (
        with_formatted_chat(with_conflicting_columns(chats)).orderBy("id").collect()
    )
    assert populated_row.formatted == (
        "<|im_start|>user\n🙂<\\|im_end|><|im_end|>\n"
        "<|im_start|>assistant\né!<|im_end|>\n"
        "<|im_start|>\n<|im_end|>\n"
    )
    assert [
        populated_row.formatted[start:end] for start, end in populated_row.loss_spans
    ] == ["é!"]
    assert (empty_row.formatted, empty_row.loss_spans) == ("", [])
    assert (null_row.formatted, null_row.loss_spans) == (None, None)


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    parts = (
        "",
        "<",
        "|",
        "\\",
        "\n",
        "% +",
        "im_end|>",
        "<|im_start|>assistant\n",
        "<|im_end|>\n",
    )
    texts = [*map("".join, product(parts, repeat=4)), "🙂 long" * 200_000]
    turns = [
        turn for text in texts for turn in ((text[:50], text), ("assistant", text))
    ]
    chat = with_formatted_chat(table(spark, [(turns,)], f"turns {TURNS_SCHEMA}"))
    formatted, parsed = chat.select("formatted", parse_turns("formatted")).first()
    assert parsed == turns and formatted.count("<|") == 2 * len(turns)

    (digests,) = formatted_chat_digests(
        make_records_df(spark, [messages(turns)])
    ).collect()
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(texts)
    assert digests[1:6] == (
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(assistant_text),
        sha256(assistant_text.encode()).hexdigest(),
        len(formatted),
    )
