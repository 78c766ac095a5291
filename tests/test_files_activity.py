import pytest
from pyspark.sql import functions as F

from lakeworks.operators import schemas
from lakeworks.plans import files as file_jobs
from lakeworks.sources import census


def test_conform_nested(spark):
    df = spark.createDataFrame([((1, 2.5), [(3, {"k": 1})], {"a": 1})],
                               "s struct<i:int, f:float>, a array<struct<j:int, m:map<string,int>>>, m map<string,int>")
    out = schemas.conform_to_warehouse(df)
    assert out.schema.simpleString() == ("struct<s:struct<i:bigint,f:double>,"
                                         "a:array<struct<j:bigint,m:string>>,m:string>")
    r = out.first()
    assert r.s.i == 1 and r.a[0].m == '{"k":1}' and r.m == '{"a":1}'


def test_avro_rules():
    schema = {"type": "record", "name": "r", "fields": [
        {"name": "u", "type": ["null", "int"]},
        {"name": "m", "type": {"type": "map", "values": "long"}},
        {"name": "e", "type": {"type": "enum", "name": "E", "symbols": ["A"]}},
        {"name": "x", "type": {"type": "fixed", "name": "F", "size": 4}},
        {"name": "d", "type": {"type": "bytes", "logicalType": "decimal", "precision": 9, "scale": 2}},
        {"name": "t", "type": {"type": "long", "logicalType": "timestamp-micros"}},
        {"name": "rs", "type": {"type": "array", "items": {"type": "record", "name": "R", "fields": [
            {"name": "z", "type": "float"}]}}},
    ]}
    assert schemas.avro_fields(schema) == [
        ("u", "INTEGER", "NULLABLE"), ("m", "STRING", "NULLABLE"), ("e", "STRING", "NULLABLE"),
        ("x", "BYTES", "NULLABLE"), ("d", "NUMERIC", "NULLABLE"), ("t", "TIMESTAMP", "NULLABLE"),
        ("rs", "RECORD", "REPEATED"), ("rs.z", "FLOAT", "NULLABLE")]


def test_parquet_census_mapping(spark, small_dir):
    rows = {(r.table_name, r.field_name): r.avro_type
            for r in file_jobs.parquet_schema_census(spark, small_dir).collect()}
    assert rows[("user_profiles", "user_id")] == '"long"'
    assert rows[("user_profiles", "age")] == '"int"'
    assert rows[("user_profiles", "is_active")] == '"boolean"'
    assert rows[("user_profiles", "signup_date")] == '{"type": "int", "logicalType": "date"}'
    assert rows[("audit_entries", "timestamp")] == '{"type": "long", "logicalType": "timestamp-millis"}'
    assert rows[("raw_emails", "raw")] == '"binary"'
    assert {t for t, _ in rows} == set(file_jobs.PROJECT_TABLES)


def test_avro_header_reader_rejects_garbage():
    with pytest.raises(ValueError):
        census.avro_header_metadata(b"PAR1 not avro")


def test_record_schema_per_file(spark, small_dir):
    import json
    listing = census.list_files(spark, small_dir, ".parquet", recursive=False).withColumn("table_name", F.lit("t"))
    rows = census.record_schemas(census.parquet_schema_census(listing)).collect()
    by_file = {r.path.rsplit("/", 1)[-1]: json.loads(r.schema_json) for r in rows}
    users = by_file["user_profiles.parquet"]
    assert users["type"] == "record" and users["name"] == "ParquetSchema"
    assert [f["name"] for f in users["fields"]][:3] == ["user_id", "name", "age"]
    assert users["fields"][7]["type"] == {"type": "int", "logicalType": "date"}
