"""Column expressions for assigning, normalizing and sorting string labels."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    concat,
    initcap,
    left,
    lit,
    lower,
    nullifzero,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    when,
)


def first_match(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """Return the first matching rule's label, or ``default``. Null conditions count as false."""
    return coalesce(
        *(when(condition, label) for condition, label in rules), lit(default)
    )


def replace_sequentially(
    text: Column, replacements: Sequence[tuple[str, str]]
) -> Column:
    """Apply regex replacements in order, each to the output of the previous one."""
    for pattern, replacement in replacements:
        text = regexp_replace(text, pattern, replacement)
    return text


def in_label_order(label: Column, labels: Sequence[str]) -> Column:
    """Return a sort expression that follows ``labels`` and puts all other values last."""
    return nullifzero(array_position(lit(list(labels)), label)).asc_nulls_last()


def is_in_tuples(columns: Sequence[str], tuples: Iterable[Sequence]) -> Column:
    """Check whether the columns match one of a small set of literal tuples; nulls never match.

    Supports partition pruning and, unlike chained ORs, keeps the expression tree flat at any size.
    """
    non_null_tuples = [row for row in tuples if None not in row]
    literal_rows = (
        [lit(v).alias(name) for name, v in zip(columns, row, strict=True)]
        for row in non_null_tuples
    )
    return struct(*columns).isin([struct(*values) for values in literal_rows])


def is_blank(text: Column) -> Column:
    """Check whether the string is empty or contains only whitespace."""
    return ~text.rlike(r"\S")


def title_case(text: Column) -> Column:
    """Lowercase the string, then title-case the first character of each space-separated word.

    ``initcap`` alone would also start a word after a hyphen or other punctuation.
    """
    words = transform(
        split(lower(text), " "),
        lambda word: concat(initcap(left(word, lit(1))), substr(word, lit(2))),
    )
    return array_join(words, " ")
