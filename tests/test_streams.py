import os
import shutil

import pytest
from pyspark.sql import functions as F

from lakeworks.plans import streams
from lakeworks.session import run_dir, run_namespace
from lakeworks.streaming import ingest

from compare import assert_same_rows

CASES = [
    (streams.required_column_validation, streams.REQUIRED_COLUMN_VALIDATION_SQL),
    (streams.people_stream_append, streams.PEOPLE_STREAM_APPEND_SQL),
    (streams.audit_activity_stream, streams.AUDIT_ACTIVITY_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_restart_adds_nothing(spark, small_dir, tmp_path):
    # A copy of the message table stands in for a folder that keeps receiving files.
    folder = tmp_path / "in"
    folder.mkdir()
    shutil.copy(os.path.join(small_dir, "ingest_messages.parquet"), folder / "ingest_messages.parquet")
    name = f"{run_namespace(spark, 'restart')}.people"
    ckpt = run_dir(spark, "restart-ckpt")
    streams.load_people_stream(spark, str(folder), name, ckpt)
    first = spark.table(name).count()
    streams.load_people_stream(spark, str(folder), name, ckpt)
    assert spark.table(name).count() == first
    # A new file arriving later is picked up once.
    shutil.copy(os.path.join(small_dir, "ingest_messages.parquet"), folder / "ingest_messages-2.parquet")
    for _ in range(2):
        streams.load_people_stream(spark, str(folder), name, ckpt)
        assert spark.table(name).count() == 2 * first


def test_table_stored_as_folder_gives_the_same_rows(spark, small_dir, tmp_path):
    messages = spark.read.parquet(os.path.join(small_dir, "ingest_messages.parquet"))
    messages.repartition(3).write.parquet(str(tmp_path / "ingest_messages.parquet"))
    one, many = (sorted(map(tuple, streams.people_stream_append(spark, d).collect())) for d in (small_dir, str(tmp_path)))
    assert one == many


def test_stream_without_rows_leaves_an_empty_table(spark, small_dir, tmp_path):
    messages = spark.read.parquet(os.path.join(small_dir, "ingest_messages.parquet"))
    messages.limit(0).write.parquet(str(tmp_path / "ingest_messages.parquet"))
    assert streams.people_stream_append(spark, str(tmp_path)).count() == 0
    assert streams.json_stream_ingest(spark, str(tmp_path)).count() == 0


def test_event_timestamps_need_a_full_date(spark):
    # Made-up values of the JSON field, with the instant in UTC that each stands for.
    cases = {'"10:15"': None, "2024": None, '"2024-03-01T10:15:00"': "2024-03-01 10:15:00",
             '"2024-03-01T10:15:00+02:00"': "2024-03-01 08:15:00", '"2024-03-01"': "2024-03-01 00:00:00"}
    rows = [(k, f'{{"timestamp": {value}, "event_type": "view", "user_id": 1}}') for k, value in enumerate(cases)]
    found = ingest.validate_events(spark.createDataFrame(rows, "msg_offset long, payload string")).orderBy("msg_offset")
    assert [r[0] for r in found.selectExpr("CAST(event_ts AS string)").collect()] == list(cases.values())


def test_replayed_batch_replaces_itself(spark):
    name = f"{run_namespace(spark, 'replay')}.t"
    write = ingest.batch_table_writer({name: None})
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    ingest.create_sinks(batch, [name])
    write(batch, 0)
    write(batch, 0)
    write(batch.limit(1), 1)
    assert spark.table(name).count() == 3


def test_event_reasons(spark):
    # Made-up payloads, one per rule.
    rows = [
        (1, '{"timestamp": "2024-03-01T01:02:03.5Z", "event_type": "view", "user_id": -4, "value": 1.5}'),
        (2, '{"timestamp": "2024-03-01T01:02:03Z", "event_type": "view", "user_id": 4}'),
        (3, '{"timestamp": "yesterday", "event_type": "view", "user_id": 4}'),
        (4, '{"event_type": "view", "user_id": 4}'),
        (5, '{"timestamp": null, "event_type": "view", "user_id": 4}'),
        (6, '{"timestamp": "2024-03-01T01:02:03Z", "user_id": 4}'),
        (7, '{"timestamp": "2024-03-01T01:02:03Z", "event_type": "view", "user_id": "4"}'),
        (8, '{"timestamp": "2024-03-01T01:02:03Z", "event_type": "view"}'),
        (9, '{"timestamp": "2024-03-01T01:'),
        (10, ''),
        (11, '[1, 2]'),
    ]
    df = spark.createDataFrame(rows, "msg_offset bigint, payload string")
    got = {r.msg_offset: r for r in ingest.validate_events(df).collect()}
    assert [got[i].reason for i in range(1, 12)] == [
        None, None, "bad_timestamp", "missing_timestamp", "missing_timestamp", "missing_event_type",
        "missing_user_id", "missing_user_id", "unparsable", "unparsable", "unparsable"]
    assert got[1].user_id == -4 and got[1].value == 1.5 and got[2].value is None
    assert got[3].event_type is None


def test_people_reasons(spark):
    rows = [(1, '{"id": 5, "name": " Ann ", "age": 30}'), (2, '{"id": "12", "age": "x"}'),
            (3, '{"name": "B", "age": null}'), (4, '{"id": 1.5}'), (5, 'nope'), (6, '{"id": 7, "extra": {"a": 1}}')]
    df = spark.createDataFrame(rows, "msg_offset bigint, payload string")
    got = {r.msg_offset: r for r in ingest.validate_people(df).collect()}
    assert got[1].valid and got[1].name == " Ann " and got[1].age == 30
    assert got[2].reasons == ["id_not_integer", "age_not_integer"] and got[2].id is None
    assert got[3].reasons == ["id_missing"]
    assert got[4].reasons == ["id_not_integer"]
    assert got[5].reasons == ["unparsable"] and got[5].name is None
    assert got[6].valid and got[6].id == 7


def test_missing_required_column_fails(spark):
    from pyspark.sql import types as T
    df = spark.createDataFrame([(1, "{}")], "msg_offset bigint, payload string")
    with pytest.raises(ValueError):
        ingest.validate_people(df, schema=T.StructType([T.StructField("name", T.StringType())]))


def _expected_event(payload):
    import json
    from datetime import datetime
    try:
        obj = json.loads(payload)
    except (ValueError, TypeError):
        return "unparsable"
    if not isinstance(obj, dict):
        return "unparsable"
    ts = obj.get("timestamp")
    if ts is None:
        return "missing_timestamp"
    try:
        datetime.fromisoformat(str(ts))
    except ValueError:
        return "bad_timestamp"
    if obj.get("event_type") is None:
        return "missing_event_type"
    uid = obj.get("user_id")
    if not isinstance(uid, int) or isinstance(uid, bool):
        return "missing_user_id"
    return None


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_events_against_python_rules(spark, request, which):
    from lakeworks.plans.common import read_table
    data_dir = request.getfixturevalue(which)
    msgs = read_table(spark, data_dir, "ingest_messages").filter(F.col("topic") == "events")
    want = {r.msg_offset: _expected_event(r.payload) for r in msgs.collect()}
    got = {r.msg_offset: r.reason for r in streams.json_stream_ingest(spark, data_dir).collect()}
    assert got == want
