"""Message-stream and audit-stream jobs, plus the people validation load.

Each stream job reads its table as a file stream, runs with
``trigger(availableNow=True)`` against a checkpoint in the shared work area,
and returns its target tables read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators import audit, tables
from lakeworks.plans.audit import OPERATION_SQL
from lakeworks.plans.common import read_table, table_path
from lakeworks.session import run_dir, run_namespace
from lakeworks.streaming import ingest


def _message_stream(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    path = table_path(data_dir, "ingest_messages")
    stream = ingest.read_table_stream(spark, path, spark.read.parquet(path).schema)
    return stream.filter(F.col("topic") == topic)


def required_column_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate people messages; valid rows go to the people table, rejects with reasons apart."""
    messages = read_table(spark, data_dir, "ingest_messages").filter(F.col("topic") == "people")
    checked = ingest.validate_people(messages).select("msg_offset", "id", "name", "age", "valid", "reasons")
    ns = run_namespace(spark, "validate")
    # Both tables read the same checked rows: compute them once for the two writes.
    checked = checked.persist()
    tables.append_table(checked.filter("valid").select("msg_offset", "id", "name", "age"), f"{ns}.people")
    tables.append_table(checked.filter("NOT valid"), f"{ns}.people_rejects")
    checked.unpersist()
    good = spark.table(f"{ns}.people").select(
        "msg_offset", "id", "name", "age", F.lit(True).alias("valid"),
        F.array().cast("array<string>").alias("reasons"))
    return good.unionByName(spark.table(f"{ns}.people_rejects"))


REQUIRED_COLUMN_VALIDATION_SQL = """
WITH m AS (
  SELECT msg_offset, CASE WHEN json_valid(payload) THEN payload END AS payload,
         coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT', false) AS parsed
  FROM ingest_messages WHERE topic = 'people'),
k AS (
  SELECT msg_offset, parsed,
         json_type(CASE WHEN parsed THEN payload END, '$.id') AS id_t,
         json_type(CASE WHEN parsed THEN payload END, '$.age') AS age_t,
         json_extract_string(CASE WHEN parsed THEN payload END, '$.name') AS name,
         json_extract_string(CASE WHEN parsed THEN payload END, '$.id') AS id_s,
         json_extract_string(CASE WHEN parsed THEN payload END, '$.age') AS age_s
  FROM m),
r AS (
  SELECT *,
         parsed AND (id_t IS NULL OR id_t = 'NULL') AS id_missing,
         parsed AND id_t IS NOT NULL AND id_t <> 'NULL' AND id_t NOT IN ('BIGINT', 'UBIGINT') AS id_bad,
         parsed AND age_t IS NOT NULL AND age_t <> 'NULL'
           AND (age_t NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(age_s AS INTEGER) IS NULL) AS age_bad
  FROM k)
SELECT msg_offset,
       CASE WHEN parsed AND NOT id_missing AND NOT id_bad THEN CAST(id_s AS BIGINT) END AS id,
       name,
       CASE WHEN parsed AND NOT age_bad THEN TRY_CAST(age_s AS INTEGER) END AS age,
       (parsed AND NOT id_missing AND NOT id_bad AND NOT age_bad) AS valid,
       list_filter([CASE WHEN NOT parsed THEN 'unparsable' END,
                    CASE WHEN id_missing THEN 'id_missing' END,
                    CASE WHEN id_bad THEN 'id_not_integer' END,
                    CASE WHEN age_bad THEN 'age_not_integer' END], lambda x: x IS NOT NULL) AS reasons
FROM r
"""


def load_people_stream(spark: SparkSession, data_dir: str, table: str, checkpoint: str) -> None:
    """One availableNow run of the people stream into ``table``."""
    stream = _message_stream(spark, data_dir, "people")
    ingest.stream_append(stream, table, checkpoint, transform=ingest.shape_people)


def people_stream_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape the people stream to person rows and append each micro-batch to the person table.

    Runs again against the same checkpoint pick up only messages that arrived
    since; a replayed batch replaces its own rows.
    """
    name = f"{run_namespace(spark, 'people_stream')}.person_stream"
    checkpoint = run_dir(spark, "people-stream-checkpoint")
    load_people_stream(spark, data_dir, name, checkpoint)
    return spark.table(name).select("msg_offset", "id", "name", "age")


PEOPLE_STREAM_APPEND_SQL = """
WITH m AS (
  SELECT msg_offset, CASE WHEN json_valid(payload) THEN payload END AS p FROM ingest_messages
  WHERE topic = 'people'),
o AS (SELECT msg_offset, CASE WHEN json_type(p) = 'OBJECT' THEN p END AS p FROM m)
SELECT msg_offset,
       CASE WHEN json_type(p, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(p, '$.id') AS BIGINT) END
         AS id,
       CASE WHEN json_type(p, '$.name') = 'VARCHAR' THEN json_extract_string(p, '$.name') END AS name,
       CASE WHEN json_type(p, '$.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(p, '$.age') AS INTEGER) END
         AS age
FROM o
"""


def accepted_people(messages: DataFrame) -> DataFrame:
    """The person rows of the messages with an integer id and, if any, an integer age."""
    return ingest.validate_people(messages).where("valid").select("msg_offset", "id", "name", "age")


def load_current_people(spark: SparkSession, data_dir: str, table: str, checkpoint: str) -> None:
    """One availableNow run of the people stream that brings ``table`` up to date."""
    ingest.stream_upsert(_message_stream(spark, data_dir, "people"), table, checkpoint, "id", "msg_offset", accepted_people)


def people_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one current row per person from the people stream; the latest message replaces earlier ones whole."""
    name = f"{run_namespace(spark, 'people_current')}.people_current"
    load_current_people(spark, data_dir, name, run_dir(spark, "people-current-checkpoint"))
    return spark.table(name).select("id", "name", "age", "msg_offset")


PEOPLE_STREAM_UPSERT_SQL = f"""
WITH people AS ({REQUIRED_COLUMN_VALIDATION_SQL})
SELECT id, arg_max(struct_pack(v := name), msg_offset).v AS name, arg_max(struct_pack(v := age), msg_offset).v AS age,
       max(msg_offset) AS msg_offset
FROM people WHERE valid GROUP BY id
"""


def load_events_stream(spark: SparkSession, data_dir: str, good: str, bad: str, checkpoint: str) -> None:
    """One availableNow run of the events stream into the events and rejects tables."""
    stream = _message_stream(spark, data_dir, "events")
    ingest.stream_split(stream, good, bad, F.col("reason").isNull(), checkpoint,
                        transform=ingest.validate_events)


def json_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the events stream; accepted rows go to the events table, rejects with a reason apart."""
    ns = run_namespace(spark, "events_stream")
    good, bad = f"{ns}.events", f"{ns}.events_rejects"
    load_events_stream(spark, data_dir, good, bad, run_dir(spark, "events-stream-checkpoint"))
    cols = ["msg_offset", "event_ts", "event_type", "user_id", "value", "reason"]
    return spark.table(good).select(*cols).unionByName(spark.table(bad).select(*cols))


def load_activity_stream(spark: SparkSession, data_dir: str, bucket: str, table: str, checkpoint: str) -> None:
    """One availableNow run of the audit stream, classified, into ``table``."""
    path = table_path(data_dir, "audit_entries")
    stream = ingest.read_table_stream(spark, path, spark.read.parquet(path).schema)
    ingest.stream_append(stream, table, checkpoint,
                         transform=lambda b: audit.classify_operations(b, bucket, now=None))


def audit_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every 'lake-raw-landing' storage call as it arrives; late entries included."""
    name = f"{run_namespace(spark, 'audit_stream')}.activity_sink"
    load_activity_stream(spark, data_dir, "lake-raw-landing", name, run_dir(spark, "audit-stream-checkpoint"))
    return spark.table(name).select("bucket_name", "blob_name", "operation", "timestamp", "user_email")


AUDIT_ACTIVITY_STREAM_SQL = f"""
SELECT resource.labels.bucket_name AS bucket_name, protoPayload.resourceName AS blob_name,
       {OPERATION_SQL} AS operation,
       timezone('UTC', "timestamp") AS "timestamp", protoPayload.authenticationInfo.principalEmail AS user_email
FROM audit_entries
WHERE resource.type = 'storage_bucket' AND resource.labels.bucket_name = 'lake-raw-landing'
  AND protoPayload.methodName IS NOT NULL
"""
