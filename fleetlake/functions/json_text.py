"""Strict JSON parsing."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_KEY = f"seal_{secrets.token_hex(8)}"


def parse_object(text: Column, schema: StructType | MapType | str) -> Column:
    """Parse ``text`` as a struct or map; null unless it is one JSON object matching ``schema``.

    ``from_json`` alone cannot distinguish ``{}`` from malformed JSON, returns partial results for
    truncated input and ignores trailing content. The text is therefore parsed inside a wrapper
    object whose structure is valid only when the text is exactly one complete value. The input
    cannot spoof the wrapper, because the sentinel key that delimits it is random.
    """
    value_type = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    wrapper_schema = StructType().add(
        _SENTINEL_KEY, MapType(StringType(), ArrayType(value_type))
    )
    parsed = from_json(
        concat(
            lit(f'{{"{_SENTINEL_KEY}":{{"values":['),
            text,
            lit(f'],"{_SENTINEL_KEY}":[]}}}}'),
        ),
        wrapper_schema.add("unreadable", "string"),
        {**STRICT_JSON, "columnNameOfCorruptRecord": "unreadable"},
    )

    def extract_single_value(wrapper: Column) -> Column:
        arrays = wrapper[_SENTINEL_KEY]
        is_valid = (
            wrapper["unreadable"].isNull()
            & (size(arrays) == 2)
            & arrays[_SENTINEL_KEY].isNotNull()
        )
        return when(is_valid & (size(arrays["values"]) == 1), get(arrays["values"], 0))

    # Bind the parsed wrapper to a lambda variable so each reference does not parse the JSON again.
    return get(transform(array(parsed), extract_single_value), 0)


def is_object(text: Column) -> Column:
    """Check whether ``text`` is one well-formed JSON object with any fields. Never returns null."""
    return parse_object(text, StructType()).isNotNull()


def on_one_line(document: Column) -> Column:
    """Remove line breaks from well-formed JSON, where they can only occur between tokens."""
    return regexp_replace(document, r"[\r\n]\s*", "")
