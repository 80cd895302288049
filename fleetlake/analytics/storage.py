"""Object storage usage by bucket and prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode

from fleetlake.functions.uris import bucket_and_key, folder_of, prefixes_of


def usage_by_prefix(listing: DataFrame) -> DataFrame:
    """Roll up object count, total bytes and last modified time per bucket and prefix, at any depth.

    ``listing`` has each object's ``uri``, ``size`` and ``modified_at``. Objects are pre-aggregated
    by parent folder, so only folder rows are exploded into their ancestor prefixes.
    """
    per_folder = (
        listing.select(*bucket_and_key(col("uri")), "size", "modified_at")
        .groupBy("bucket", folder_of(col("key")).alias("folder"))
        .agg(
            count("*").alias("objects"),
            count_if(col("size") == 0).alias("empty_objects"),
            F.sum("size").alias("total_bytes"),
            F.max("modified_at").alias("modified_at"),
        )
    )
    sums = (
        F.sum(name).alias(name) for name in ("objects", "empty_objects", "total_bytes")
    )
    return (
        per_folder.withColumn("prefix", explode(prefixes_of(col("folder"))))
        .groupBy("bucket", "prefix")
        .agg(*sums, F.max("modified_at").alias("last_modified_at"))
    )
