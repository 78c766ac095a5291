import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.operators import nested, protect
from lakeworks.plans import protect as jobs
from lakeworks.plans.common import read_table

from compare import assert_same_rows, spark_rows

CASES = [
    (jobs.student_records_protected_copy, jobs.STUDENT_RECORDS_PROTECTED_COPY_SQL),
    (jobs.nested_rebuild, jobs.NESTED_REBUILD_SQL),
    (jobs.nested_path_transform, jobs.NESTED_PATH_TRANSFORM_SQL),
    (jobs.sql_function_apply, jobs.SQL_FUNCTION_APPLY_SQL),
    (jobs.suffix_mask, jobs.SUFFIX_MASK_SQL),
    (jobs.policy_column_mask, jobs.POLICY_COLUMN_MASK_SQL),
    (jobs.column_encrypt_roundtrip, jobs.STUDENT_RECORDS_SQL),
    (jobs.row_access_policy, jobs.ROW_ACCESS_POLICY_SQL),
    (jobs.restricted_view_publish, jobs.RESTRICTED_VIEW_PUBLISH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_protected_schema(spark, small_dir):
    out = jobs.student_records_protected_copy(spark, small_dir)
    acct = out.schema["personalInfo"].dataType["bankDetails"].dataType["account"].dataType
    assert acct["accountNo"].dataType == T.StringType()
    assert out.schema["meta"].dataType.names == ["source", "ingest.batch"]


def test_field_listing(spark, small_dir):
    rows = [tuple(r) for r in jobs.schema_field_listing(spark, small_dir).collect()]
    assert len(rows) == 23
    assert rows[0] == ("rollNo", "INTEGER", "NULLABLE")
    assert ("personalInfo.bankDetails.balance", "NUMERIC", "NULLABLE") in rows
    assert ("contacts", "RECORD", "REPEATED") in rows
    assert ("contacts.value", "STRING", "NULLABLE") in rows
    assert rows[-1] == ("meta.`ingest.batch`", "STRING", "NULLABLE")


def test_round_trip_identity_without_null_structs(spark):
    schema = "a bigint, s struct<x: string, t: struct<y: decimal(38,9), z: int>>, `w.v` string"
    from decimal import Decimal
    df = spark.createDataFrame([(1, ("p", (Decimal("1.5"), 2)), "q"), (2, ("", (None, None)), None)], schema)
    back = nested.rebuild_nested(nested.flatten_leaves(df), df.schema)
    assert spark_rows(back) == spark_rows(df)
    assert back.schema.simpleString() == df.schema.simpleString()


def test_leaf_names_collide(spark):
    df = spark.createDataFrame([((1,), (2,))], "a struct<n:int>, b struct<n:int>")
    with pytest.raises(ValueError):
        nested.flatten_leaves(df, names="leaf")


def test_unknown_path_is_an_error(spark, small_dir):
    students = read_table(spark, small_dir, "student_records")
    with pytest.raises(ValueError):
        nested.transform_paths(students, ["personalInfo.nope"], F.upper)
    with pytest.raises(ValueError):
        nested.transform_paths(students, ["nope"], F.upper)


def test_decimal_text_drops_trailing_zeros(spark):
    from decimal import Decimal
    df = spark.createDataFrame([((Decimal(61234),),), ((Decimal("0.50"),),), ((None,),)],
                               "s struct<d: decimal(38,9)>")
    out = nested.transform_paths(df, ["s.d"], lambda c: F.concat(c, F.lit("xyz")))
    assert [r.s.d for r in out.collect()] == ["61234xyz", "0.5xyz", None]


def test_wrong_key_fails(spark, small_dir):
    students = read_table(spark, small_dir, "student_records")
    enc = protect.encrypt_paths(students, [jobs.ACCOUNT_NO], os.urandom(32))
    dec = protect.decrypt_paths(enc, [jobs.ACCOUNT_NO], os.urandom(32), {jobs.ACCOUNT_NO: T.LongType()})
    with pytest.raises(Exception):
        dec.collect()


def test_no_grant_no_rows(spark, small_dir):
    students = read_table(spark, small_dir, "student_records")
    assert protect.row_policy(students, {"advisor": [F.col("department") == "arts"]}, "guest").count() == 0


def test_masks(spark):
    df = spark.createDataFrame([("Charlie",), ("Bob",), (None,), ("ab cdéf",)], "name string")
    got = [r.name for r in protect.mask_suffix(df, "name").collect()]
    assert got == ["****arlie", "****Bob", None, "**** cdéf"]


def test_auditor_sees_clear(spark, small_dir):
    users = read_table(spark, small_dir, "user_profiles")
    out = protect.mask_by_policy(users, jobs.USER_TAGS, jobs.TAG_RULES, jobs.CLEARED, "auditor")
    assert spark_rows(out) == spark_rows(users)


def test_encrypted_table_holds_no_plaintext(spark, small_dir):
    from lakeworks.operators import tables
    from lakeworks.session import run_namespace
    students = read_table(spark, small_dir, "student_records")
    key = os.urandom(32)
    enc = protect.encrypt_paths(students, [jobs.ACCOUNT_NO, jobs.IFSC], key)
    name = f"{run_namespace(spark, 'enc')}.s"
    tables.copy_table(spark, enc, name)
    stored = spark.table(name)
    acct = stored.schema["personalInfo"].dataType["bankDetails"].dataType["account"].dataType
    assert acct["accountNo"].dataType == T.BinaryType() and acct["ifsc"].dataType == T.BinaryType()
    plain = {str(r.a) for r in students.select(F.col(jobs.ACCOUNT_NO).alias("a")).collect() if r.a is not None}
    cipher = [bytes(r.a) for r in stored.select(F.col(jobs.ACCOUNT_NO).alias("a")).collect() if r.a is not None]
    assert cipher and not any(p.encode() in c for p in plain for c in cipher)
    back = protect.decrypt_paths(stored, [jobs.ACCOUNT_NO, jobs.IFSC], key,
                                 {jobs.ACCOUNT_NO: T.LongType(), jobs.IFSC: T.StringType()})
    assert sorted(spark_rows(back), key=repr) == sorted(spark_rows(students), key=repr)
