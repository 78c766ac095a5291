"""Who wrote what others read: data flow between principals, from storage audit entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

READS = ["storage.objects.get"]
WRITES = ["storage.objects.create", "storage.objects.insert"]
OBJECT = ["bucket_name", "resource_name"]


def last_writers(entries: DataFrame) -> DataFrame:
    """For every read of a stored object, when and by whom it was last written at or before that time.

    Among writes at one instant the greatest ``insertId`` wins. ``written_at`` and ``writer`` are NULL for an object
    without an earlier write, and for reads that name no bucket or object.

    An object's history is cut into hours. Within an hour a running maximum finds the latest write; the last write of
    earlier hours comes from one summary row an hour. So a very busy object is spread over many tasks.
    """
    calls = entries.where((F.col("resource.type") == "storage_bucket")
                          & F.col("protoPayload.methodName").isin(READS + WRITES)).select(
        "insertId", "timestamp", F.col("resource.labels.bucket_name").alias("bucket_name"),
        F.col("protoPayload.resourceName").alias("resource_name"),
        F.col("protoPayload.authenticationInfo.principalEmail").alias("principal"),
        F.col("protoPayload.methodName").isin(READS).alias("is_read"))
    named = F.col("bucket_name").isNotNull() & F.coalesce(F.col("resource_name") != "", F.lit(False))
    write = F.when(~F.col("is_read"), F.struct(F.col("timestamp").alias("at"), "insertId", F.col("principal").alias("by")))
    traced = calls.where(named).withColumns({"hour": F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000)), "write": write})

    earlier = Window.partitionBy(*OBJECT).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (traced.groupBy(*OBJECT, "hour").agg(F.max("write").alias("last"))
             .select(*OBJECT, "hour", F.max("last").over(earlier).alias("before")))
    so_far = Window.partitionBy(*OBJECT, "hour").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (traced.withColumn("same_hour", F.max("write").over(so_far)).where("is_read")
             .join(hours, [*OBJECT, "hour"]).withColumn("last", F.coalesce("same_hour", "before")))

    read = ["insertId", "timestamp", *OBJECT, F.col("principal").alias("reader")]
    nameless = calls.where(F.col("is_read") & ~named).select(
        *read, F.lit(None).cast("timestamp").alias("written_at"), F.lit(None).cast("string").alias("writer"))
    return found.select(*read, F.col("last.at").alias("written_at"), F.col("last.by").alias("writer")).unionByName(nameless)
