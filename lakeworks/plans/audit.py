"""Audit-log jobs over the ``audit_entries`` table.

Each job reads the whole table and returns a DataFrame. The ``*_SQL`` constants
state the same results in DuckDB SQL over the tables as views; the tests
compare the two.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from lakeworks.operators import audit, lineage
from lakeworks.plans.common import read_table, utc


def audit_operation_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage calls on 'finance-exports' in the 48 hours before 2024-03-31, classified."""
    logs = read_table(spark, data_dir, "audit_entries")
    return audit.classify_operations(logs, "finance-exports", now=utc("2024-03-31T00:00:00Z"),
                                     lookback=timedelta(hours=48))


# The operation rules in SQL: first case-sensitive match of insert, delete, get.
OPERATION_SQL = """CASE WHEN protoPayload.methodName LIKE '%insert%' THEN 'WRITE'
            WHEN protoPayload.methodName LIKE '%delete%' THEN 'DELETE'
            WHEN protoPayload.methodName LIKE '%get%' THEN 'READ'
            ELSE 'UNKNOWN' END"""

AUDIT_OPERATION_CLASSIFY_SQL = f"""
SELECT resource.labels.bucket_name AS bucket_name,
       protoPayload.resourceName AS blob_name,
       {OPERATION_SQL} AS operation,
       timezone('UTC', "timestamp") AS "timestamp",
       protoPayload.authenticationInfo.principalEmail AS user_email
FROM audit_entries
WHERE resource.type = 'storage_bucket'
  AND resource.labels.bucket_name = 'finance-exports'
  AND protoPayload.methodName IS NOT NULL
  AND "timestamp" >= TIMESTAMPTZ '2024-03-29 00:00:00+00'
"""


def bucket_object_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object create and read calls on 'lake-curated', newest first."""
    return audit.bucket_activity(read_table(spark, data_dir, "audit_entries"), "lake-curated")


_OBJECT_NAME_SQL = """CASE WHEN protoPayload.resourceName IS NULL OR protoPayload.resourceName = '' THEN 'N/A'
            ELSE regexp_extract(protoPayload.resourceName, '[^/]*$') END"""

BUCKET_OBJECT_ACTIVITY_SQL = f"""
SELECT timezone('UTC', "timestamp") AS "timestamp", protoPayload.authenticationInfo.principalEmail AS "user",
       protoPayload.methodName AS method,
       {_OBJECT_NAME_SQL} AS object_name
FROM audit_entries
WHERE resource.type = 'storage_bucket' AND resource.labels.bucket_name = 'lake-curated'
  AND protoPayload.methodName IN ('storage.objects.create', 'storage.objects.get')
ORDER BY "timestamp" DESC, "user" ASC NULLS LAST, method ASC NULLS LAST, object_name ASC NULLS LAST
"""


def last_hour_bucket_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object create and read calls on 'lake-raw-landing' from 11:00 on 2024-03-31."""
    return audit.recent_activity(read_table(spark, data_dir, "audit_entries"), "lake-raw-landing",
                                 now=utc("2024-03-31T12:00:00Z"), lookback=timedelta(hours=1))


LAST_HOUR_BUCKET_ACTIVITY_SQL = f"""
SELECT timezone('UTC', "timestamp") AS "timestamp", protoPayload.authenticationInfo.principalEmail AS "user",
       protoPayload.methodName AS method,
       {_OBJECT_NAME_SQL} AS object_name
FROM audit_entries
WHERE resource.type = 'storage_bucket' AND resource.labels.bucket_name = 'lake-raw-landing'
  AND protoPayload.methodName IN ('storage.objects.create', 'storage.objects.get')
  AND "timestamp" >= TIMESTAMPTZ '2024-03-31 11:00:00+00'
ORDER BY "timestamp" DESC, "user" ASC NULLS LAST, method ASC NULLS LAST, object_name ASC NULLS LAST
"""


def data_access_log_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-access entries of 'ml-feature-store' with 'N/A' for missing fields."""
    return audit.flatten_access_logs(read_table(spark, data_dir, "audit_entries"),
                                     "ml-feature-store", "lake-prod-4821")


DATA_ACCESS_LOG_FLATTEN_SQL = """
SELECT timezone('UTC', "timestamp") AS "timestamp",
       coalesce(protoPayload.methodName, 'N/A') AS method_name,
       coalesce(protoPayload.resourceName, 'N/A') AS resource_name,
       coalesce(protoPayload.authenticationInfo.principalEmail, 'N/A') AS principal_email
FROM audit_entries
WHERE resource.type = 'storage_bucket' AND resource.labels.bucket_name = 'ml-feature-store'
  AND logName = 'projects/lake-prod-4821/logs/audit%2Fdata_access'
  AND protoPayload IS NOT NULL
"""


def table_write_job_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse job inserts that write into table 'orders_daily'."""
    return audit.table_write_jobs(read_table(spark, data_dir, "audit_entries"), "orders_daily")


TABLE_WRITE_JOB_AUDIT_SQL = """
WITH parsed AS (
  SELECT *, CASE WHEN json_valid(jsonPayload) THEN jsonPayload END AS j FROM audit_entries
  WHERE resource.type = 'warehouse_dataset')
SELECT insertId, timezone('UTC', "timestamp") AS "timestamp",
       protoPayload.authenticationInfo.principalEmail AS principal_email,
       resource.labels.project_id AS project_id,
       json_extract_string(j, '$.metadata.jobChange.job.jobName') AS job_name,
       json_extract_string(j, '$.metadata.jobChange.job.jobConfig.queryConfig.destinationTable.tableId')
         AS destination_table
FROM parsed
WHERE json_extract_string(j, '$.methodName') = 'warehouse.JobService.InsertJob'
  AND json_extract_string(j, '$.metadata.jobChange.job.jobConfig.queryConfig.destinationTable.tableId')
      = 'orders_daily'
"""


def audit_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads and deletes on 'finance-exports' in the data-access log from 2024-03-15."""
    logs = read_table(spark, data_dir, "audit_entries")
    hits = audit.scan_audit_log(
        logs, resource_type="storage_bucket", bucket="finance-exports",
        methods=["storage.objects.get", "storage.objects.delete"],
        start=utc("2024-03-15T00:00:00Z"),
        log_name="projects/lake-prod-4821/logs/audit%2Fdata_access")
    return hits.select("insertId", "timestamp", "receiveTimestamp",
                       audit.method().alias("method_name"),
                       audit.resource_name().alias("resource_name"),
                       audit.principal().alias("principal_email"))


AUDIT_LOG_SCAN_SQL = """
SELECT insertId, timezone('UTC', "timestamp") AS "timestamp", timezone('UTC', receiveTimestamp) AS receiveTimestamp,
       protoPayload.methodName AS method_name,
       protoPayload.resourceName AS resource_name,
       protoPayload.authenticationInfo.principalEmail AS principal_email
FROM audit_entries
WHERE resource.type = 'storage_bucket' AND resource.labels.bucket_name = 'finance-exports'
  AND protoPayload.methodName IN ('storage.objects.get', 'storage.objects.delete')
  AND "timestamp" >= TIMESTAMPTZ '2024-03-15 00:00:00+00'
  AND logName = 'projects/lake-prod-4821/logs/audit%2Fdata_access'
"""


def newest_audit_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most recent entries of 'lake-raw-landing' by event time."""
    return audit.newest_entries(read_table(spark, data_dir, "audit_entries"), "lake-raw-landing", 100)


NEWEST_AUDIT_ENTRIES_SQL = """
SELECT insertId, timezone('UTC', "timestamp") AS "timestamp", protoPayload.methodName AS method_name,
       protoPayload.authenticationInfo.principalEmail AS principal_email
FROM audit_entries
WHERE resource.labels.bucket_name = 'lake-raw-landing'
ORDER BY "timestamp" DESC, insertId ASC
LIMIT 100
"""


def principal_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage calls per principal, bucket and hour with counts per operation."""
    return audit.principal_activity(read_table(spark, data_dir, "audit_entries"))


PRINCIPAL_HOURLY_ACTIVITY_SQL = f"""
WITH c AS (
  SELECT protoPayload.authenticationInfo.principalEmail AS principal_email,
         resource.labels.bucket_name AS bucket_name,
         date_trunc('hour', timezone('UTC', "timestamp")) AS hour,
         {OPERATION_SQL} AS op
  FROM audit_entries
  WHERE resource.type = 'storage_bucket' AND protoPayload.methodName IS NOT NULL)
SELECT principal_email, bucket_name, hour, count(*) AS calls,
       count(*) FILTER (WHERE op = 'WRITE') AS "write",
       count(*) FILTER (WHERE op = 'DELETE') AS "delete",
       count(*) FILTER (WHERE op = 'READ') AS "read",
       count(*) FILTER (WHERE op = 'UNKNOWN') AS "unknown"
FROM c GROUP BY ALL
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per bucket and event day, how many arrived over an hour late, and the worst delay."""
    return audit.late_arrivals(read_table(spark, data_dir, "audit_entries"), timedelta(hours=1))


LATE_ARRIVAL_REPORT_SQL = """
SELECT resource.labels.bucket_name AS bucket_name,
       CAST(timezone('UTC', "timestamp") AS DATE) AS event_date,
       count(*) AS entries,
       count(*) FILTER (WHERE epoch_us(receiveTimestamp) - epoch_us("timestamp") > 3600000000) AS late_entries,
       max(epoch_us(receiveTimestamp) - epoch_us("timestamp")) / 1000000.0 AS max_delay_seconds
FROM audit_entries GROUP BY ALL
"""


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit entries delivered more than once, with their number of copies."""
    return audit.repeated_deliveries(read_table(spark, data_dir, "audit_entries"))


DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT insertId, count(*) AS copies, first(resource.labels.bucket_name) AS bucket_name
FROM audit_entries GROUP BY insertId HAVING count(*) > 1
"""


def object_read_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every read of a stored object, who last wrote the object before and when."""
    return lineage.last_writers(read_table(spark, data_dir, "audit_entries"))


OBJECT_READ_LINEAGE_SQL = """
WITH calls AS (
  SELECT insertId, timezone('UTC', "timestamp") AS "timestamp", resource.labels.bucket_name AS bucket_name,
         protoPayload.resourceName AS resource_name, protoPayload.authenticationInfo.principalEmail AS principal,
         protoPayload.methodName AS method
  FROM audit_entries WHERE resource.type = 'storage_bucket'),
writes AS (
  SELECT bucket_name, resource_name, "timestamp" AS written_at, arg_max(struct_pack(p := principal), insertId).p AS writer
  FROM calls WHERE method IN ('storage.objects.create', 'storage.objects.insert') AND resource_name <> ''
  GROUP BY ALL)
SELECT r.insertId, r."timestamp", r.bucket_name, r.resource_name, r.principal AS reader, w.written_at, w.writer
FROM (SELECT * FROM calls WHERE method = 'storage.objects.get') r ASOF LEFT JOIN writes w
  ON r.bucket_name = w.bucket_name AND r.resource_name = w.resource_name AND r."timestamp" >= w.written_at
"""
