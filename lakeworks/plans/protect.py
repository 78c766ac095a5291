"""Nested-data and protection jobs over ``student_records``, ``user_profiles`` and
``person_loads``. Every job is one projection (or filter) over a full scan."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.operators import nested, protect, tables
from lakeworks.plans.common import read_table, table_path
from lakeworks.session import run_namespace

ACCOUNT_NO = "personalInfo.bankDetails.account.accountNo"
IFSC = "personalInfo.bankDetails.account.ifsc"


def _define_strcon(spark: SparkSession) -> None:
    # The protecting function: the value's text followed by 'xyz'; NULL stays NULL.
    protect.define_sql_function(spark, "strcon", "s STRING", "STRING", "concat(s, 'xyz')")


def student_records_protected_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy of the student table with account number and department passed through strcon."""
    _define_strcon(spark)
    students = read_table(spark, data_dir, "student_records")
    protected = nested.transform_paths(students, [ACCOUNT_NO, "department"],
                                       lambda c: F.call_function("strcon", c))
    name = f"{run_namespace(spark, 'protected')}.student_records_protected"
    tables.copy_table(spark, protected, name)
    return spark.table(name)


def _struct_sql(null_guard: str, fields: str) -> str:
    return f"CASE WHEN {null_guard} IS NULL THEN NULL ELSE struct_pack({fields}) END"


_ACCOUNT_PROTECTED = _struct_sql(
    "personalInfo.bankDetails.account",
    "accountNo := CAST(personalInfo.bankDetails.account.accountNo AS VARCHAR) || 'xyz', "
    "ifsc := personalInfo.bankDetails.account.ifsc")
_BANK_PROTECTED = _struct_sql(
    "personalInfo.bankDetails",
    f"balance := personalInfo.bankDetails.balance, account := {_ACCOUNT_PROTECTED}, "
    "bankname := personalInfo.bankDetails.bankname")

STUDENT_RECORDS_PROTECTED_COPY_SQL = f"""
SELECT rollNo,
       {_struct_sql("personalInfo", "first_name := personalInfo.first_name, last_name := personalInfo.last_name, "
                    f"age := personalInfo.age, bankDetails := {_BANK_PROTECTED}, gender := personalInfo.gender")}
         AS personalInfo,
       department || 'xyz' AS department, college, guardian, contacts, meta
FROM student_records
"""


def nested_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the student table to its leaves, then rebuild the nested rows."""
    students = read_table(spark, data_dir, "student_records")
    flat = nested.flatten_leaves(students, names="path")
    return nested.rebuild_nested(flat, students.schema)


NESTED_REBUILD_SQL = """
SELECT rollNo,
  struct_pack(first_name := personalInfo.first_name, last_name := personalInfo.last_name,
    age := personalInfo.age,
    bankDetails := struct_pack(balance := personalInfo.bankDetails.balance,
      account := struct_pack(accountNo := personalInfo.bankDetails.account.accountNo,
                             ifsc := personalInfo.bankDetails.account.ifsc),
      bankname := personalInfo.bankDetails.bankname),
    gender := personalInfo.gender) AS personalInfo,
  department, college,
  struct_pack(name := guardian.name, phone := guardian.phone) AS guardian,
  contacts,
  struct_pack(source := meta.source, "ingest.batch" := meta."ingest.batch") AS meta
FROM student_records
"""

# Leaves upper-cased by nested_path_transform, one of them inside the contacts array.
UPPER_PATHS = ["personalInfo.first_name", "personalInfo.bankDetails.bankname", "guardian.phone",
               "contacts.value"]


def nested_path_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-case four nested leaves, including every contact value, keeping shape."""
    students = read_table(spark, data_dir, "student_records")
    return nested.transform_paths(students, UPPER_PATHS, F.upper)


_BANK_UPPER = _struct_sql(
    "personalInfo.bankDetails",
    "balance := personalInfo.bankDetails.balance, account := personalInfo.bankDetails.account, "
    "bankname := upper(personalInfo.bankDetails.bankname)")

NESTED_PATH_TRANSFORM_SQL = f"""
SELECT rollNo,
       {_struct_sql("personalInfo", "first_name := upper(personalInfo.first_name), "
                    "last_name := personalInfo.last_name, age := personalInfo.age, "
                    f"bankDetails := {_BANK_UPPER}, gender := personalInfo.gender")} AS personalInfo,
       department, college,
       {_struct_sql("guardian", "name := guardian.name, phone := upper(guardian.phone)")} AS guardian,
       list_transform(contacts, lambda x: {_struct_sql("x", "kind := x.kind, value := upper(x.value)")})
         AS contacts,
       meta
FROM student_records
"""


def sql_function_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define strcon and apply it to department and college."""
    _define_strcon(spark)
    students = read_table(spark, data_dir, "student_records").select("rollNo", "department", "college")
    return protect.apply_sql_function(students, "strcon", ["department", "college"])


SQL_FUNCTION_APPLY_SQL = """
SELECT rollNo, department || 'xyz' AS department, college || 'xyz' AS college FROM student_records
"""


def schema_field_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the student table as dotted path, warehouse type and mode.

    The schema comes from the Parquet footer (metadata only, no data pages).
    """
    schema = read_table(spark, data_dir, "student_records").schema
    return spark.createDataFrame(nested.schema_fields(schema), "field_path string, type string, mode string")


def suffix_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person rows with names masked to '****' and their last five characters."""
    loads = read_table(spark, data_dir, "person_loads").select(
        "id", "name", "age", "gender", "_load_id", "_loaded_at")
    return protect.mask_suffix(loads, "name")


SUFFIX_MASK_SQL = """
SELECT id, '****' || right(name, 5) AS name, age, gender, _load_id, timezone('UTC', _loaded_at) AS _loaded_at FROM person_loads
"""

# Column tags, the rule per tag and the tags each principal may read in clear.
USER_TAGS = {"name": "identity", "phone_numbers": "contact", "address.street": "location"}
TAG_RULES = {"identity": "hash", "contact": "nullify", "location": "partial"}
CLEARED = {"auditor": ["identity", "contact", "location"], "analyst": []}


def policy_column_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analyst's view of user_profiles: name hashed, phones nulled, street masked."""
    users = read_table(spark, data_dir, "user_profiles")
    return protect.mask_by_policy(users, USER_TAGS, TAG_RULES, CLEARED, "analyst")


POLICY_COLUMN_MASK_SQL = f"""
SELECT user_id, sha256(name) AS name, age, is_active,
       {_struct_sql("address", "street := CASE WHEN length(address.street) <= 4 THEN address.street "
                    "ELSE repeat('X', length(address.street) - 4) || right(address.street, 4) END, "
                    "city := address.city")} AS address,
       CAST(NULL AS VARCHAR[]) AS phone_numbers, tier, signup_date,
       timezone('UTC', last_login) AS last_login, credit_cents
FROM user_profiles
"""


def column_encrypt_roundtrip(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Encrypt account number and IFSC with AES-GCM, store, then decrypt on read.

    The key defaults to a fresh random 256-bit key for the run.
    """
    key = key or os.urandom(32)
    students = read_table(spark, data_dir, "student_records")
    types = {ACCOUNT_NO: T.LongType(), IFSC: T.StringType()}
    encrypted = protect.encrypt_paths(students, [ACCOUNT_NO, IFSC], key)
    name = f"{run_namespace(spark, 'encrypted')}.student_records_encrypted"
    tables.copy_table(spark, encrypted, name)
    return protect.decrypt_paths(spark.table(name), [ACCOUNT_NO, IFSC], key, types)


STUDENT_RECORDS_SQL = "SELECT * FROM student_records"


def row_access_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student rows the 'advisor' principal may see (grants ORed)."""
    students = read_table(spark, data_dir, "student_records").select("rollNo", "department", "college")
    grants = {"advisor": [F.col("department") == "arts", F.col("college") == "Kestrel Polytechnic"]}
    return protect.row_policy(students, grants, "advisor")


ROW_ACCESS_POLICY_SQL = """
SELECT rollNo, department, college FROM student_records
WHERE department = 'arts' OR college = 'Kestrel Polytechnic'
"""


def restricted_view_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish people_adult: adults only, names masked."""
    name = f"{run_namespace(spark, 'published')}.people_adult"
    masked = {"id": "id", "name": "concat('****', substring(name, -5, 5))", "age": "age", "_load_id": "_load_id"}
    return protect.restricted_view(spark, name, f"parquet.`{table_path(data_dir, 'person_loads')}`", masked, "age >= 18")


RESTRICTED_VIEW_PUBLISH_SQL = """
SELECT id, '****' || right(name, 5) AS name, age, _load_id FROM person_loads WHERE age >= 18
"""
