"""Structured Streaming loads: shape a stream to a table, validate JSON rows,
and append each micro-batch exactly once.

Streams into one table fill a folded table (see ``streaming.folded``), which merges small batches. Streams that are
split over several tables write catalog tables partitioned by the micro-batch id; each batch overwrites only its own
partition. Either way a batch replayed after a failure adds nothing, and the checkpoint makes a restarted query resume
where it stopped. Runs use ``trigger(availableNow=True)``: process what has arrived, then stop.

JSON checks use Spark's VARIANT type (``try_parse_json``, ``variant_get``,
``schema_of_variant``), so a token's JSON type is known without Python.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.functions.columns import whole_json
from lakeworks.operators.tables import create_table, quote_name, table_exists
from lakeworks.streaming.folded import FoldedTable

BATCH_ID = "_batch_id"

# Variant type names of JSON integers.
INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder of the file system that holds it."""
    context = spark.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(context._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory()


def read_table_stream(spark: SparkSession, path: str, schema: T.StructType,
                      max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Stream the Parquet table at ``path``, oldest files first, with files that arrive later.

    A table stored as a folder is read from that folder. A table stored as one file
    ``name.parquet`` is read from the folder around it: the file and every other whose name begins with
    ``name``, such as ``name-2.parquet``. A backlog is cut into micro-batches of at most ``max_files_per_trigger``
    files, also under ``availableNow``, so catching up never builds one huge batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_folder(spark, path):
        return reader.option("pathGlobFilter", "*.parquet").parquet(path)
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name.removesuffix(".parquet") + "*.parquet").parquet(folder)


def json_payload(c: Column | str) -> Column:
    """The payload as a VARIANT when it is a JSON object, else NULL."""
    v = whole_json(c)
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def json_kind(v: Column, path: str) -> Column:
    """JSON type of the value at ``path``: NULL when absent, 'VOID' for JSON null."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def is_json_integer(v: Column, path: str) -> Column:
    return F.coalesce(json_kind(v, path).isin(list(INTEGER_KINDS)), F.lit(False))


def is_absent_or_null(v: Column, path: str) -> Column:
    kind = json_kind(v, path)
    return kind.isNull() | (kind == F.lit("VOID"))


def validate_people(messages: DataFrame, payload: str = "payload",
                    required: Sequence[str] = ("id",),
                    schema: T.StructType | None = None) -> DataFrame:
    """Check people payloads against ``id BIGINT NOT NULL, name STRING, age INT``.

    Adds id, name, age, valid and reasons. Reasons, in order: 'unparsable'
    (not a JSON object; no other reason then), 'id_missing', 'id_not_integer'
    (a JSON string such as "12" counts), 'age_not_integer'. Fields that fail
    are NULL; extra fields are ignored. Fails when a required column is not
    in the target schema.
    """
    schema = schema or T.StructType([T.StructField("id", T.LongType(), False),
                                     T.StructField("name", T.StringType()),
                                     T.StructField("age", T.IntegerType())])
    missing = [c for c in required if c not in schema.names]
    if missing:
        raise ValueError(f"required columns missing from the target schema: {missing}")
    # Parse each payload once; every check below reads the parsed value.
    messages = messages.withColumn("_v", json_payload(payload))
    v = F.col("_v")
    parsed = v.isNotNull()
    id_missing = parsed & is_absent_or_null(v, "$.id")
    id_bad = parsed & ~id_missing & ~is_json_integer(v, "$.id")
    age_bad = parsed & ~is_absent_or_null(v, "$.age") & ~(
        is_json_integer(v, "$.age") & F.try_variant_get(v, "$.age", "int").isNotNull())
    reasons = F.filter(F.array(
        F.when(~parsed, F.lit("unparsable")),
        F.when(id_missing, F.lit("id_missing")),
        F.when(id_bad, F.lit("id_not_integer")),
        F.when(age_bad, F.lit("age_not_integer")),
    ), lambda r: r.isNotNull())
    return messages.withColumns({
        "id": F.when(parsed & ~id_missing & ~id_bad, F.try_variant_get(v, "$.id", "bigint")),
        "name": F.when(parsed, F.try_variant_get(v, "$.name", "string")),
        "age": F.when(parsed & ~age_bad, F.try_variant_get(v, "$.age", "int")),
        "reasons": reasons,
    }).withColumn("valid", F.size("reasons") == 0).drop("_v")


def shape_people(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """People message to person row: integer id and age, string name, else NULL."""
    messages = messages.withColumn("_v", json_payload(payload))
    v = F.col("_v")
    return messages.select(
        "msg_offset",
        F.when(is_json_integer(v, "$.id"), F.try_variant_get(v, "$.id", "bigint")).alias("id"),
        F.when(json_kind(v, "$.name") == "STRING", F.variant_get(v, "$.name", "string")).alias("name"),
        F.when(is_json_integer(v, "$.age"), F.try_variant_get(v, "$.age", "int")).alias("age"))


def iso_timestamp(text: Column) -> Column:
    """An ISO-8601 text with a full date as a timestamp, in UTC where it names no zone; else NULL."""
    zoned = text.rlike(r"\d{2}:\d{2}.*(Z|[+-]\d{2}(:?\d{2})?)$")
    timed = text.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}")
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}([T ]|$)"),
                  F.try_to_timestamp(F.when(zoned, text).when(timed, F.concat(text, F.lit("Z")))
                                     .otherwise(F.concat(text, F.lit("T00:00:00Z")))))


def validate_events(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Typed events with the first failing check as ``reason`` (NULL when accepted).

    Checks in order: 'unparsable', 'missing_timestamp', 'bad_timestamp' (no text,
    or text that is not an ISO-8601 timestamp with a full date), 'missing_event_type', 'missing_user_id'
    (absent, null or not an integer). Typed fields are NULL on rejected rows.
    """
    messages = messages.withColumn("_v", json_payload(payload))
    v = F.col("_v")
    ts_text = F.try_variant_get(v, "$.timestamp", "string")
    ts = F.when(json_kind(v, "$.timestamp") == "STRING", iso_timestamp(ts_text))
    reason = (F.when(v.isNull(), F.lit("unparsable"))
              .when(is_absent_or_null(v, "$.timestamp"), F.lit("missing_timestamp"))
              .when(ts.isNull(), F.lit("bad_timestamp"))
              .when(is_absent_or_null(v, "$.event_type"), F.lit("missing_event_type"))
              .when(~is_json_integer(v, "$.user_id"), F.lit("missing_user_id")))
    ok = reason.isNull()
    return messages.select(
        "msg_offset",
        F.when(ok, ts).alias("event_ts"),
        F.when(ok, F.try_variant_get(v, "$.event_type", "string")).alias("event_type"),
        F.when(ok, F.try_variant_get(v, "$.user_id", "bigint")).alias("user_id"),
        F.when(ok, F.try_variant_get(v, "$.value", "double")).alias("value"),
        reason.alias("reason"))


def batch_table_writer(tables_by_filter: Mapping[str, Column | None],
                       transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function that writes each micro-batch to one or more tables.

    ``tables_by_filter`` maps a table name to the filter of rows it receives
    (None for all). Each table is partitioned by the batch id and a batch
    overwrites only its own partition (``INSERT OVERWRITE ... PARTITION``), so
    replays add no rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        shaped = transform(batch) if transform else batch
        spark = shaped.sparkSession
        several = len(tables_by_filter) > 1
        if several:
            # Every target reads the same shaped batch: compute it once. Lost
            # cached blocks are recomputed from the batch's source files.
            shaped = shaped.persist()
        for name, cond in tables_by_filter.items():
            rows = shaped.filter(cond) if cond is not None else shaped
            cols = [c for c in spark.table(name).columns if c != BATCH_ID]
            view = f"lw_batch_{uuid.uuid4().hex[:12]}"
            rows.select(*cols).createOrReplaceTempView(view)
            spark.sql(f"INSERT OVERWRITE TABLE {quote_name(name)} PARTITION (`{BATCH_ID}` = {int(batch_id)}) "
                      f"SELECT {', '.join(f'`{c}`' for c in cols)} FROM {view}")
            spark.catalog.dropTempView(view)
        if several:
            shaped.unpersist()
    return write


def create_sinks(stream: DataFrame, names: Sequence[str],
                 transform: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Create the tables that are absent, so that a stream without rows leaves empty tables."""
    spark = stream.sparkSession
    shaped = spark.createDataFrame([], stream.schema)
    schema = (transform(shaped) if transform else shaped).withColumn(BATCH_ID, F.lit(0).cast("bigint")).schema
    for name in names:
        if not table_exists(spark, name):
            create_table(spark, name, schema, partition_by=[BATCH_ID])


def run_available(stream: DataFrame, writer, checkpoint: str, query_name: str | None = None) -> None:
    """Process everything that has arrived, then stop; resumes from ``checkpoint``."""
    q = (stream.writeStream.foreachBatch(writer)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True))
    if query_name:
        q = q.queryName(query_name)
    q.start().awaitTermination()


def stream_append(stream: DataFrame, table: str, checkpoint: str,
                  transform: Callable[[DataFrame], DataFrame] | None = None, **options) -> FoldedTable:
    """Append every micro-batch of ``stream`` (after ``transform``) exactly once to a table that stays compact.

    The rows lie in ``<checkpoint>-rows``, and ``table`` is a catalog view of them. ``options`` are those of ``FoldedTable``.
    """
    spark = stream.sparkSession
    empty = spark.createDataFrame([], stream.schema)
    rows = FoldedTable(spark, f"{checkpoint}-rows", (transform(empty) if transform else empty).schema, **options)
    rows.publish(table)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows.append(transform(batch) if transform else batch, batch_id)
        rows.publish(table)

    run_available(stream, write, checkpoint)
    rows.settle()
    rows.publish(table)
    return rows


def stream_split(stream: DataFrame, good_table: str, reject_table: str, accepted: Column,
                 checkpoint: str, transform: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Route accepted rows to ``good_table`` and the rest to ``reject_table``, per micro-batch."""
    create_sinks(stream, [good_table, reject_table], transform)
    writer = batch_table_writer({good_table: accepted, reject_table: ~accepted}, transform)
    run_available(stream, writer, checkpoint)


def stream_upsert(stream: DataFrame, table: str, checkpoint: str, key: str, order: str,
                  transform: Callable[[DataFrame], DataFrame] | None = None, **options) -> FoldedTable:
    """Keep ``table`` with one current row per ``key``: the one with the greatest ``order`` of all messages so far.

    Replaced rows are dropped when batches are merged, so the stored rows stay in proportion to the keys. Neither the cut
    into batches nor the order of messages matters, and a replayed batch changes nothing.
    """
    return stream_append(stream, table, checkpoint, transform, key=key, order=order, **options)
