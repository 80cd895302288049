"""Every built-in query handles empty tables, null rows and duplicate rows."""

import pytest
from pyspark.sql.types import StructType

from fleetlake.llm import queries
from fleetlake.llm.tables import SCHEMAS
from tests.helpers import write_rows

# One synthetic row per table.
ROWS = {
    "documents": (100, "a few words of text", "en", "web", 19),
    "labels": (100, 1, 0),
    "benchmark": (1, "A few words. Of text."),
    "pages": (1, "https://example.com/", "<p>text"),
    "embeddings": (100, [1.0, 2.0], 0),
}
PER_ROW_QUERIES = (
    queries.source_mix,
    queries.near_duplicates,
    queries.document_shards,
    queries.page_texts,
    queries.token_stream,
    queries.benchmark_leaks,
    queries.document_token_counts,
    queries.quality_scores,
)


def write_tables(data_dir, copies):
    """Write the tables with widened numeric types and an extra column with a conflicting name."""
    for name, row in ROWS.items():
        schema = (
            SCHEMAS[name].replace(" int", " bigint").replace("float", "double")
            + ", score int"
        )
        null_row = (None,) * len(StructType.fromDDL(schema))
        rows = [(*row, 7), (row[0] + 1, *row[1:], 7), null_row] * copies
        write_rows(data_dir / f"{name}.parquet", rows, schema)
    return str(data_dir)


@pytest.mark.parametrize("copies", [0, 2])
def test_queries_handle_empty_null_and_duplicate_input(spark, tmp_path, copies):
    data_dir = write_tables(tmp_path, copies)
    for query in PER_ROW_QUERIES:
        assert len(query(spark, data_dir).collect()) == 3 * copies, query.__name__
    results = queries.nearest_embeddings(spark, data_dir).collect()
    assert [row[:4] for row in results] == [
        (100, rank + 1, 101, 0.0) for rank in range(copies)
    ]
