"""Compaction, reconciliation, lineage, upserts, index refresh and schema rules on small inputs."""

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from lakeworks.operators import classify, compaction, lineage, nested, protect, reconcile, schemas, tables
from lakeworks.plans import audit, files, streams, text
from lakeworks.plans.common import read_table
from lakeworks.session import run_dir, run_namespace
from lakeworks.streaming import ingest

START = datetime(2024, 3, 1, 23, 30, tzinfo=timezone.utc)


def test_compaction_keeps_rows_and_bounds_files(spark, small_dir):
    entries = read_table(spark, small_dir, "audit_entries")
    root = run_dir(spark, "small-files")
    entries.repartition(30).write.parquet(root)
    limit = 40_000
    path, archive = compaction.compact_by_day(spark, root, max_file_bytes=limit)
    rows = compaction.with_files(archive)
    assert sorted(map(repr, spark_rows(rows.select(*entries.columns)))) == sorted(map(repr, spark_rows(entries)))
    assert rows.where("event_day != to_date(to_utc_timestamp(timestamp, current_timezone()))").count() == 0
    days = rows.select("event_day", "file_path", "file_bytes").distinct().groupBy("event_day").agg(
        F.count("*").alias("files"), F.sum("file_bytes").alias("bytes"), F.max("file_bytes").alias("largest")).collect()
    assert all(d.largest <= limit and d.files <= 1 + 2 * d.bytes / limit for d in days)
    _, again = compaction.compact_by_day(spark, path, max_file_bytes=limit)
    assert again.exceptAll(archive).count() == 0
    assert {r.folder for r in rows.selectExpr("split(file_path, '/')[size(split(file_path, '/')) - 2] AS folder").distinct().collect()} == {
        f"event_day={d.event_day}" for d in days}


def test_compaction_of_an_empty_archive(spark):
    root = run_dir(spark, "no-rows")
    spark.createDataFrame([], "timestamp timestamp, a int").write.parquet(root)
    _, archive = compaction.compact_by_day(spark, root)
    assert compaction.with_files(archive).count() == 0


def test_reconciliation_counts_copies(spark):
    source = spark.createDataFrame([(1, None), (1, None), (2, "b"), (3, "c"), (3, "c")], "id int, t string")
    target = spark.createDataFrame([("b ", 2), (None, 1), ("c", 3), ("c", 3)], "t string, id int")
    assert sorted(map(tuple, reconcile.differing_copies(source, target).collect()), key=repr) == [
        (1, None, 2, 1), (2, "b ", 0, 1), (2, "b", 1, 0)]
    assert reconcile.differing_copies(source, source).count() == 0


def test_last_writers_match_sql(spark, mid_dir):
    assert assert_same_rows(audit.object_read_lineage(spark, mid_dir), mid_dir, audit.OBJECT_READ_LINEAGE_SQL) > 0


def test_last_writers_across_hours_and_ties(spark):
    def call(n, minutes, method, name, who, bucket="b"):
        return (n, START + timedelta(minutes=minutes), ("storage_bucket", (bucket,)), (method, name, (who,)))

    get, put = "storage.objects.get", "storage.objects.create"
    entries = spark.createDataFrame(
        [call("1", 0, put, "o", "ann"), call("2", 0, put, "o", "bob"), call("3", 0, get, "o", "r"), call("4", 300, get, "o", "r"),
         call("5", 301, put, "o", None), call("6", 302, get, "o", "r"), call("7", -1, get, "o", "r"), call("8", 5, get, "O", "r"),
         call("9", 5, get, "", "r"), call("a", 1, put, "", "ann"), call("b", 5, get, "o", "r", None)],
        "insertId string, timestamp timestamp, resource struct<type: string, labels: struct<bucket_name: string>>, "
        "protoPayload struct<methodName: string, resourceName: string, authenticationInfo: struct<principalEmail: string>>")
    got = {r.insertId: (r.written_at is not None, r.writer) for r in lineage.last_writers(entries).collect()}
    assert got == {"3": (True, "bob"), "4": (True, "bob"), "6": (True, None), "7": (False, None), "8": (False, None),
                   "9": (False, None), "b": (False, None)}


def test_upserts_match_sql(spark, mid_dir):
    assert assert_same_rows(streams.people_stream_upsert(spark, mid_dir), mid_dir, streams.PEOPLE_STREAM_UPSERT_SQL) > 0


def test_upserts_resume_and_ignore_order(spark, tmp_path):
    folder, schema = str(tmp_path / "messages"), "msg_offset bigint, payload string"

    def arrive(*rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)

    def update():
        stream = ingest.read_table_stream(spark, folder, spark.read.parquet(folder).schema)
        ingest.stream_upsert(stream, name, str(tmp_path / "checkpoint"), "id", "msg_offset", streams.accepted_people)
        return sorted(map(tuple, spark.table(name).select("id", "name", "age", "msg_offset").collect()))

    name = f"{run_namespace(spark, 'upsert')}.people"
    arrive((5, '{"id": 1, "name": "new"}'), (6, '{"id": 1, "age": "x"}'), (2, '{"id": 2, "age": 7}'))
    assert update() == [(1, "new", None, 5), (2, None, 7, 2)]
    arrive((4, '{"id": 1, "name": "late", "age": 3}'), (9, '{"id": 2, "name": "b"}'))
    assert update() == update() == [(1, "new", None, 5), (2, "b", None, 9)]


def test_refresh_embeds_changed_chunks_only(spark):
    def samples(*texts):
        return spark.createDataFrame([(f"{i}.txt", t) for i, t in enumerate(texts)], "file_name string, text string")

    label = "~" * 14 + "Category: {}" + "~" * 14 + "Subcategory: s" + "~" * 14 + "MainAsk: m"
    guides = spark.createDataFrame([("g", "guide")], "doc_name string, text string")
    old, encoder = text.build_index(samples("a" * 600 + label.format("x"), "same" + label.format("x"), "gone"), guides)
    seen = []

    class Watched:
        def transform(self, df, column):
            seen.extend(r[column] for r in df.collect())
            return encoder.transform(df, column)

    today = samples("b" + "a" * 599 + label.format("x"), "same" + label.format("y"))
    new = text.refresh_index(old, today, guides, Watched())
    rows = {(r.filename, r.offset): (r.document, r.category, r.embedded_now) for r in new.collect()}
    assert rows == {("0.txt", 0): ("b" + "a" * 511, "Category: x", True), ("0.txt", 412): ("a" * 188, "Category: x", False),
                    ("1.txt", 0): ("same", "Category: y", False), ("g", 0): ("guide", None, False)}
    assert seen == ["b" + "a" * 511]
    assert text.refresh_index(new, today, guides, encoder).where("embedded_now").count() == 0


def test_reused_avro_types_are_resolved():
    point = {"type": "record", "name": "Point", "fields": [{"name": "x", "type": "int"}]}
    schema = {"type": "record", "name": "Line", "namespace": "geo", "fields": [
        {"name": "start", "type": point}, {"name": "end", "type": ["null", "Point"]},
        {"name": "more", "type": {"type": "array", "items": "geo.Point"}}, {"name": "next", "type": ["null", "Line"]}]}
    assert schemas.avro_fields(json.dumps(schema)) == [
        ("start", "RECORD", "NULLABLE"), ("start.x", "INTEGER", "NULLABLE"), ("end", "RECORD", "NULLABLE"),
        ("end.x", "INTEGER", "NULLABLE"), ("more", "RECORD", "REPEATED"), ("more.x", "INTEGER", "NULLABLE"),
        ("next", "RECORD", "NULLABLE")]


def test_schema_lookup(spark, small_dir):
    found = {(r.table_name, r.field_path): (r.type, r.mode) for r in files.schema_path_lookup(spark, small_dir).collect()}
    assert len(found) == 12 * len(files.LOOKUP_PATHS)
    assert found["student_records", "contacts.value"] == ("STRING", "NULLABLE")
    assert found["student_records", "meta.`ingest.batch`"][1] == "NULLABLE"
    assert found["student_records", "personalInfo.salary"] == found["person_loads", "personalInfo"] == (None, None)
    assert found["user_profiles", "phone_numbers"] == ("STRING", "REPEATED")
    assert nested.lookup_fields({"t": spark.range(1).schema}, ["ID", "id.x"]) == [("t", "ID", None, None), ("t", "id.x", None, None)]


def test_pinned_table_ignores_repeated_loads(spark):
    root = run_dir(spark, "pinned")
    loads = spark.createDataFrame([(1, 100), (2, 130)], "id int, _load_id bigint")
    loads.write.partitionBy("_load_id").parquet(root)
    name = f"{run_namespace(spark, 'pinned')}.people"
    assert tables.register_table(spark, name, root, load_id=120).count() == 1
    loads.write.mode("append").partitionBy("_load_id").parquet(root)
    spark.catalog.refreshTable(f"{name}_files")
    assert spark.table(f"{name}_files").count() == 4 and spark.table(name).count() == 1


def test_published_view_is_seen_by_other_sessions(spark, small_dir):
    name = f"{run_namespace(spark, 'shared')}.adults"
    protect.restricted_view(spark, name, f"parquet.`{small_dir}/person_loads.parquet`", {"id": "id"}, "age >= 18")
    assert spark.newSession().table(name).columns == ["id"]


def test_old_loads_follow_new_ones(spark):
    name = f"{run_namespace(spark, 'old_format')}.people"
    tables.append_table(spark.createDataFrame([(1, "f", 80)], "id int, gender string, load int"), name)
    tables.append_table(spark.createDataFrame([(7, 2)], "load int, id int"), name)
    assert sorted(map(tuple, spark.table(name).collect())) == [(1, "f", 80), (2, None, 7)]
    with pytest.raises(ValueError):
        tables.append_table(spark.createDataFrame([(1, 2)], "id int, other int"), name)


def test_rare_categories_are_learnt(spark):
    # Made-up samples: one category in thirty, with words of its own.
    rows = [(f"{i}", f"common words number {i % 7} and " + ("turbine blade" if i % 30 == 0 else "invoice payment"),
             "Rare" if i % 30 == 0 else "Usual") for i in range(600)]
    samples = spark.createDataFrame(rows, "file_name string, body string, label string")
    wrong = classify.cross_validated_predictions(samples).where("label != predicted").count()
    assert wrong == 0
