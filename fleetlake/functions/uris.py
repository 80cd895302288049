"""Parse object store URIs and keys. Values are case-sensitive and never decoded or trimmed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    left,
    length,
    regexp_extract,
    split,
    substring_index,
    transform,
    when,
)

_URI_PATTERN = r"(?s)://([^/]*+)/*+(.*)"


def bucket_and_key(uri: Column) -> tuple[Column, Column]:
    """Extract the ``bucket`` and ``key`` after a URI's first ``://``; both are null without one.

    ``parse_url`` would reject spaces and truncate a key at ``?`` or ``#``.
    """
    bucket, key = (
        when(uri.contains("://"), regexp_extract(uri, _URI_PATTERN, n)) for n in (1, 2)
    )
    return bucket.alias("bucket"), key.alias("key")


def folder_of(key: Column) -> Column:
    """Return a key's prefix through its last slash, or an empty string if it has no slash."""
    return left(key, length(key) - length(substring_index(key, "/", -1)))


def prefixes_of(key: Column) -> Column:
    """Return the empty prefix and every slash-terminated prefix of a key."""

    def build_prefix(_: Column, depth: Column) -> Column:
        parts = F.slice(split(key, "/"), 1, depth)
        return array_join(array_append(parts, ""), "/")

    return transform(split(key, "/"), build_prefix)
