"""Small test corpora. All text is synthetic."""

import random

from tests.helpers import table

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "hash",
    "Size",
    "score",
    "shard",
    "fingerprint",
    "lot",
    "odd.`name",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "one",
    "Two  Words ",
    "it's they'll  'd   \n\n  x\r\n",
    "a   b   c　　 d\u0085 \x1c e     f",
    "日本語のテキスト 🙂🙂 é ß É",
    "<|endoftext|> x  <|endoftext|><|endoftext|>y <|endoftext",
    "nul\x00 \x00\x00 !!! ! 1234567890",
    "x" * 22 + " " + "x" * 22 + " " + "x" * 23 + " " + "x" * 24,
    "ab" * 5000,
)


def generate_text(num_words, seed):
    """Generate synthetic text with a highly skewed word frequency distribution."""
    rng = random.Random(seed)
    syllables = "ta ne ri so mu ka le di po vu sha en or il".split()

    def generate_word():
        return "".join(rng.choices(syllables, k=rng.choice((1, 1, 2, 3, 3))))

    return " ".join(generate_word() for _ in range(num_words))


def documents(spark, texts, ids=None, sources=None):
    ids = range(len(texts)) if ids is None else ids
    rows = zip(ids, texts, sources or ["web"] * len(texts), strict=True)
    return table(spark, list(rows), DOCUMENT_SCHEMA)


def with_conflicting_columns(df):
    escaped_names = (name.replace("`", "``") for name in CONFLICTING_COLUMNS)
    return df.selectExpr(
        "*", *(f"map('kept', 1) AS `{name}`" for name in escaped_names)
    )


def collect_by_id(df, column, key="doc_id"):
    return {row[key]: row[column] for row in df.collect()}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
