"""Lake-table jobs over ``person_loads``, ``user_profiles`` and ``student_records``.

Jobs that create tables do so in a fresh namespace stored under the shared
work area (see ``lakeworks.session.run_namespace``), and return the table read
back, so the result is what the table holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.columns import utc_date
from lakeworks.operators import relational, tables, versions
from lakeworks.operators.tables import LOAD_ID, LOADED_AT
from lakeworks.plans.common import read_table, table_path, utc
from lakeworks.session import run_namespace
from lakeworks.sources.files import scan_parquet

PERSON_COLUMNS = ["id", "name", "age", "gender", LOAD_ID, LOADED_AT]

# The project's own tables, counted by table_row_counts.
PROJECT_TABLES = ["audit_entries", "person_loads", "student_records", "user_profiles", "raw_emails",
                  "labelled_emails", "guideline_docs", "fx_rates", "rate_requests", "kb_pages",
                  "search_results", "ingest_messages"]

# Loads from this id on carry the gender column.
GENDER_FIRST_LOAD = 80


def person_table_load_and_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the person table load by load, adding gender when loads start carrying it.

    Loads that share a schema are appended in one write each (their stamps keep
    them apart), so the job runs two appends and one ALTER TABLE, not one
    write per load. The table is partitioned by ``_load_id``.
    """
    loads = read_table(spark, data_dir, "person_loads")
    name = f"{run_namespace(spark, 'people')}.person"
    early = loads.filter(F.col(LOAD_ID) < GENDER_FIRST_LOAD).select(
        "id", "name", "age", LOAD_ID, LOADED_AT)
    late = loads.filter(F.col(LOAD_ID) >= GENDER_FIRST_LOAD).select(*PERSON_COLUMNS)
    tables.append_table(early, name, partition_by=[LOAD_ID])
    tables.evolve_append(late, name, partition_by=[LOAD_ID])
    return spark.table(name).select(*PERSON_COLUMNS)


PERSON_LOADS_SQL = "SELECT id, name, age, gender, _load_id, timezone('UTC', _loaded_at) AS _loaded_at FROM person_loads"

PERSON_TABLE_LOAD_AND_EVOLVE_SQL = """
SELECT id, name, age, CASE WHEN _load_id < 80 THEN NULL ELSE gender END AS gender, _load_id,
       timezone('UTC', _loaded_at) AS _loaded_at
FROM person_loads
"""


def parquet_files_to_lake_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the user Parquet file as a view and materialise it once as users_copy."""
    users = scan_parquet(spark, table_path(data_dir, "user_profiles"))
    name = f"{run_namespace(spark, 'users')}.users_copy"
    tables.create_table_as(spark, name, "SELECT * FROM users_src", views={"users_src": users})
    return spark.table(name)


USER_PROFILES_SQL = "SELECT * REPLACE (timezone('UTC', last_login) AS last_login) FROM user_profiles"


def nested_table_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the nested student table to student_records_copy with every type intact."""
    name = f"{run_namespace(spark, 'students')}.student_records_copy"
    tables.copy_table(spark, read_table(spark, data_dir, "student_records"), name)
    return spark.table(name)


STUDENT_RECORDS_SQL = "SELECT * FROM student_records"


def staging_table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the staging table person_latest with the rows of the latest load.

    The latest id is a scalar subquery (one aggregate), and the filter on it
    is applied during the scan of the same table.
    """
    loads = read_table(spark, data_dir, "person_loads")
    latest = loads.filter(F.col(LOAD_ID) == loads.select(F.max(LOAD_ID)).scalar())
    name = f"{run_namespace(spark, 'staging')}.person_latest"
    tables.overwrite_table(latest.select(*PERSON_COLUMNS), name)
    return spark.table(name)


STAGING_TABLE_OVERWRITE_SQL = """
SELECT id, name, age, gender, _load_id, timezone('UTC', _loaded_at) AS _loaded_at FROM person_loads
WHERE _load_id = (SELECT max(_load_id) FROM person_loads)
"""


def fanout_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all person rows to people_a and people_b; report each target's row count."""
    loads = read_table(spark, data_dir, "person_loads").select(*PERSON_COLUMNS)
    ns = run_namespace(spark, "fanout")
    counts = tables.fanout_append(loads, [f"{ns}.people_a", f"{ns}.people_b"])
    return counts.select(F.substring_index("target", ".", -1).alias("target"), "row_count")


FANOUT_TABLE_APPEND_SQL = """
SELECT 'people_a' AS target, count(*) AS row_count FROM person_loads
UNION ALL SELECT 'people_b', count(*) FROM person_loads
"""


def partitioned_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write person rows partitioned by the UTC date of their load; rows per date."""
    loads = read_table(spark, data_dir, "person_loads").select(*PERSON_COLUMNS)
    dated = loads.withColumn("load_date", utc_date(LOADED_AT))
    name = f"{run_namespace(spark, 'dated')}.person_by_date"
    return tables.partitioned_load(dated, name, "load_date")


PARTITIONED_TABLE_LOAD_SQL = """
SELECT CAST(timezone('UTC', _loaded_at) AS DATE) AS load_date, count(*) AS rows
FROM person_loads GROUP BY 1
"""


def table_as_of_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person table as it stood at 2024-03-15 12:00 UTC."""
    loads = read_table(spark, data_dir, "person_loads").select(*PERSON_COLUMNS)
    return versions.read_as_of_time(loads, utc("2024-03-15T12:00:00Z"))


TABLE_AS_OF_TIME_SQL = PERSON_LOADS_SQL + " WHERE _loaded_at <= TIMESTAMPTZ '2024-03-15 12:00:00+00'"


def table_as_of_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person table right after load 100."""
    loads = read_table(spark, data_dir, "person_loads").select(*PERSON_COLUMNS)
    return versions.read_as_of_load(loads, 100)


TABLE_AS_OF_LOAD_SQL = PERSON_LOADS_SQL + " WHERE _load_id <= 100"


def incremental_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person rows loaded strictly after 2024-03-15 12:00 UTC."""
    loads = read_table(spark, data_dir, "person_loads").select(*PERSON_COLUMNS)
    return versions.read_incremental(loads, utc("2024-03-15T12:00:00Z"))


INCREMENTAL_READ_SQL = PERSON_LOADS_SQL + " WHERE _loaded_at > TIMESTAMPTZ '2024-03-15 12:00:00+00'"


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per load: id, commit time and the previous load."""
    return versions.load_history(read_table(spark, data_dir, "person_loads"))


LOAD_HISTORY_SQL = """
SELECT _load_id AS load_id, timezone('UTC', min(_loaded_at)) AS loaded_at,
       lag(_load_id) OVER (ORDER BY _load_id) AS parent_id
FROM person_loads GROUP BY _load_id ORDER BY load_id
"""


def load_snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows added by each load and the running total after it."""
    return versions.load_snapshots(read_table(spark, data_dir, "person_loads"))


LOAD_SNAPSHOT_SUMMARY_SQL = """
SELECT _load_id AS load_id, timezone('UTC', min(_loaded_at)) AS loaded_at, count(*) AS added_rows,
       sum(count(*)) OVER (ORDER BY _load_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_rows
FROM person_loads GROUP BY _load_id ORDER BY load_id
"""


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any ten person rows."""
    return relational.preview(read_table(spark, data_dir, "person_loads").select(*PERSON_COLUMNS), 10)


def tagged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person and user records stacked, each tagged with its source."""
    people = read_table(spark, data_dir, "person_loads").select("id", "name")
    users = read_table(spark, data_dir, "user_profiles").select(F.col("user_id").alias("id"), "name")
    return relational.union_tagged({"person": people, "user": users})


TAGGED_UNION_SQL = """
SELECT 'person' AS tag, id, name FROM person_loads
UNION ALL SELECT 'user', user_id, name FROM user_profiles
"""


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of every project table, duplicates included."""
    return relational.row_counts({t: read_table(spark, data_dir, t) for t in PROJECT_TABLES})


TABLE_ROW_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in PROJECT_TABLES)
