"""Partitioned Parquet tables with in-place updates.

Tables remain plain Parquet, readable by any engine, and support only one writer at a time.
Executor failures do not affect the result. See ``swaps`` for recovery from an interrupted writer.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    from_json,
    lit,
    pmod,
    struct,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from fleetlake.operators.joins import join_lookup, anti_join_null_safe
from fleetlake.session import session_settings
from fleetlake.sources.paths import find, touch
from fleetlake.sources.swaps import (
    recover_interrupted_swaps,
    require_complete_table,
    write_partitions,
)
from fleetlake.workspace import cached

DEFAULT_BUCKETS = 8
BUCKET_MARKER_PREFIX = "_BUCKETS_"
# Stops Spark from looking for streaming sink metadata under a glob path and logging a stack trace.
IGNORE_STREAM_METADATA_CONF = {
    "spark.sql.streaming.fileStreamSink.ignoreMetadata": "true"
}


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
    schema_ddl = schema.toDDL() if isinstance(schema, StructType) else schema
    null_struct = lit(None).cast(f"struct<{schema_ddl}>").alias("row")
    return spark.range(0).select(null_struct).select("row.*").limit(0)


def read_if_present(reader: DataFrameReader, path: str) -> DataFrame | None:
    """Read Parquet, or return None if ``path`` does not exist. All other errors propagate."""
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_folders(
    spark: SparkSession,
    reader: DataFrameReader,
    root: str,
    partition_dirs: Collection[str],
) -> DataFrame | None:
    """Read the given partitions without listing the others, or return None if none exist."""
    if not partition_dirs:
        return None
    with session_settings(spark, IGNORE_STREAM_METADATA_CONF):
        return read_if_present(
            reader.option("basePath", root), f"{root}/{{{','.join(partition_dirs)}}}"
        )


def read_partitioned_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a ``PartitionedTable``, returning an empty DataFrame if it was never written."""
    require_complete_table(spark, path)
    df = read_if_present(spark.read.schema(schema), path) or empty_table(spark, schema)
    return df.select(StructType.fromDDL(schema).names)


@dataclass(frozen=True, eq=False)
class PartitionedTable:
    """A table whose updates read only affected partitions and rewrite only those that change.

    ``partitions`` maps each partition column to the expression that derives it. Values must be
    non-null dates, integers or simple strings. Partition columns already in the input are kept.
    """

    spark: SparkSession
    path: str
    schema: str
    partitions: Mapping[str, Column]

    def read(self) -> DataFrame:
        """Read the full table with ``schema``."""
        return read_partitioned_table(self.spark, self.path, self.schema)

    def read_folders(self, partition_dirs: Collection[str]) -> DataFrame:
        """Read the given partitions, including partition columns, without listing the others."""
        return (
            read_folders(self.spark, self._reader(), self.path, partition_dirs)
            or self._nothing
        )

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` belong to, using ``read_folders``."""
        return self.read_folders(self._folders_of(rows))

    def placed(self, rows: DataFrame) -> DataFrame:
        """Add any missing partition columns to ``rows``."""
        partition_exprs = self.partitions.items()
        return rows.withColumns(
            {name: expr for name, expr in partition_exprs if name not in rows.columns}
        )

    def recover(self) -> None:
        """Finish an interrupted write. Updates call this; writers that read first must call it."""
        recover_interrupted_swaps(self.spark, self.path, list(self.partitions))

    def append(self, rows: DataFrame, sort_by: Sequence[str] = ()) -> None:
        """Append without deduplicating. Callers must run ``recover`` and ensure rows are new."""
        write_partitions(
            self.placed(rows), self.path, list(self.partitions), sort_by, "append"
        )

    def append_missing(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Idempotently append rows whose key is not already in their partition.

        Forces a sort-merge join so existing keys are never broadcast. Spark estimates their size
        from the files, where sorted keys take about 1% of the memory that a hash table needs.
        """
        self.recover()
        existing_df = self.read_around(rows).hint("merge")
        self.append(anti_join_null_safe(self.placed(rows), existing_df, keys), keys)

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], newest_by: Sequence[str]
    ) -> None:
        """Upsert ``rows``, keeping the row with the greatest ``newest_by`` for each key.

        Keys must be unique within ``rows``. Calls are idempotent, and the result does not depend
        on their order.
        """
        self.recover()
        tiebreaker_cols = (
            name for name in rows.columns if name not in {*keys, *newest_by}
        )
        key = struct(*keys)
        rank = struct(*newest_by, *tiebreaker_cols)
        with cached(self.placed(rows)) as incoming_df:
            existing_df = self.read_around(incoming_df)
            if existing_df is self._nothing:
                self._overwrite(incoming_df, keys)
                return
            existing_ranks_df = existing_df.select(
                key.alias("_key"), rank.alias("_rank")
            )
            is_stale = (key == col("_key")) & (rank <= col("_rank"))
            with cached(
                incoming_df.join(existing_ranks_df, is_stale, "left_anti")
            ) as updates_df:
                if changed_dirs := self._folders_of(updates_df):
                    unchanged_df = anti_join_null_safe(
                        existing_df.filter(self._folder.isin(changed_dirs)),
                        updates_df,
                        keys,
                    )
                    self._overwrite(unchanged_df.unionByName(updates_df), keys)

    def replace(self, scope: DataFrame, rows: DataFrame) -> None:
        """Delete existing rows that match a row in ``scope``, then insert ``rows``.

        ``scope`` must contain either the partition columns or enough table columns to derive
        them. It must also cover ``rows`` for the operation to be idempotent.
        """
        self.recover()
        scope = self.placed(scope)
        existing_df = self.read_around(scope)
        if existing_df is self._nothing:
            self._overwrite(self.placed(rows), scope.columns)
            return
        with cached(self.placed(rows)) as incoming_df:
            row_counts = self._changes(existing_df, scope, incoming_df)
            if non_empty_dirs := [
                partition_dir for partition_dir, count in row_counts.items() if count
            ]:
                merged_df = anti_join_null_safe(
                    existing_df, scope, scope.columns
                ).unionByName(incoming_df)
                self._overwrite(
                    merged_df.filter(self._folder.isin(non_empty_dirs)), scope.columns
                )
        # Dynamic partition overwrite skips partitions with no rows, so clear those explicitly.
        for partition_dir in row_counts.keys() - non_empty_dirs:
            empty_df = self._nothing.drop(*self.partitions)
            empty_df.write.parquet(f"{self.path}/{partition_dir}", mode="overwrite")

    def _changes(
        self, existing_df: DataFrame, scope: DataFrame, incoming_df: DataFrame
    ) -> dict[str, int]:
        """Return the resulting row count of each partition that a replacement would change."""
        deletes_df = scope.distinct().withColumn("_step", lit(-1))
        deltas_df = join_lookup(existing_df, deletes_df, scope.columns, "left")
        deltas_df = deltas_df.unionByName(incoming_df.withColumn("_step", lit(1)))
        delta = col("_step")
        affected_row = when(delta.isNotNull(), struct(*existing_df.columns))
        net_changes_df = deltas_df.groupBy(
            self._folder.alias("folder"), affected_row
        ).agg(F.sum(delta).alias("net"), count_if(~delta.eqNullSafe(-1)).alias("left"))
        row_count_if_changed = when(bool_or(col("net") != 0), F.sum("left")).alias(
            "left"
        )
        return dict(
            net_changes_df.groupBy("folder")
            .agg(row_count_if_changed)
            .dropna()
            .collect()
        )

    @cached_property
    def _nothing(self) -> DataFrame:
        return self.placed(empty_table(self.spark, self.schema))

    @cached_property
    def _folder(self) -> Column:
        """A row's partition directory. Uses only partition columns, so filters on it can prune."""
        path_segments = (concat_ws("=", lit(name), name) for name in self.partitions)
        return concat_ws("/", *path_segments)

    def _folders_of(self, rows: DataFrame) -> list[str]:
        """Return the partition directories of ``rows``, collecting only one value per partition."""
        partitions_df = self.placed(rows).select(*self.partitions).distinct()
        return [
            partition_dir
            for (partition_dir,) in partitions_df.select(self._folder).collect()
        ]

    def _reader(self) -> DataFrameReader:
        require_complete_table(self.spark, self.path)
        return self.spark.read.schema(self._nothing.schema)

    def _overwrite(self, rows: DataFrame, sort_by: Sequence[str]) -> None:
        write_partitions(rows, self.path, list(self.partitions), sort_by)


def key_bucket(
    spark: SparkSession, path: str, key: str, num_buckets: int | None = None
) -> Column:
    """Return a hash bucket partition expression, so updates rewrite only the affected buckets.

    ``num_buckets`` is saved in a marker file under ``path`` on first use and cannot change later.
    """
    bucket_counts = [
        int(marker.rpartition("_")[2])
        for marker in find(spark, f"{path}/{BUCKET_MARKER_PREFIX}*")
    ]
    if not bucket_counts:
        bucket_counts = [num_buckets or DEFAULT_BUCKETS]
        touch(spark, f"{path}/{BUCKET_MARKER_PREFIX}{bucket_counts[0]}")
    elif num_buckets not in (None, bucket_counts[0]):
        raise ValueError(
            f"{path} was created with {bucket_counts[0]} buckets, not {num_buckets}"
        )
    return pmod(xxhash64(key), lit(bucket_counts[0])).cast("int")


def partition_date(timestamp_col: str) -> Column:
    """Cast a timestamp to its partition date. Nulls sort last, so they map to ``date.max``."""
    return coalesce(col(timestamp_col).cast("date"), lit(date.max))


def read_buckets_from_earliest_date(
    table: PartitionedTable, rows: DataFrame
) -> DataFrame:
    """Read each bucket in ``rows`` from that bucket's earliest ``service_date`` in ``rows`` onward.

    Requires ``bucket`` and ``service_date`` partitions. Scans grow with lateness, not history.
    """
    epoch_day = unix_date("service_date")
    min_day_by_bucket = dict(
        table.placed(rows).groupBy("bucket").agg(F.min(epoch_day)).collect()
    )
    min_day_map = from_json(lit(json.dumps(min_day_by_bucket)), "map<string, int>")
    existing_df = table.read_folders(
        [f"bucket={bucket}" for bucket in min_day_by_bucket]
    )
    return existing_df.filter(epoch_day >= min_day_map[col("bucket").cast("string")])
