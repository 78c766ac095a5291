"""File export, schema-census and type-conforming jobs over the project tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators import nested, schemas
from lakeworks.plans.common import read_table
from lakeworks.plans.tables import PROJECT_TABLES
from lakeworks.session import run_dir
from lakeworks.sources import census, files


def table_to_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export search_results as sharded CSV to a fresh folder; one row with rows_written."""
    results = read_table(spark, data_dir, "search_results")
    return files.export_csv(results, run_dir(spark, "csv-export"), mode="errorifexists")


TABLE_TO_CSV_EXPORT_SQL = "SELECT count(*) AS rows_written FROM search_results"


def parquet_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Avro-style type of every top-level column of each project table's Parquet file."""
    listing = census.list_files(spark, data_dir, ".parquet", recursive=True)
    # A table is one file, or a folder whose files share one schema: the first of them speaks for all.
    below = F.substring_index("path", data_dir.rstrip("/").rsplit("/", 1)[-1] + "/", -1)
    named = (listing.withColumn("table_name", F.regexp_extract(below, r"^([^/]+)\.parquet(?:/|$)", 1))
             .filter(F.col("table_name").isin(PROJECT_TABLES)).groupBy("table_name").agg(F.min("path").alias("path")))
    return census.parquet_schema_census(named).select("table_name", "position", "field_name", "avro_type")


def conform_to_warehouse_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_profiles cast to the warehouse type rules (int widened to bigint)."""
    return schemas.conform_to_warehouse(read_table(spark, data_dir, "user_profiles"))


CONFORM_TO_WAREHOUSE_TYPES_SQL = """
SELECT user_id, name, CAST(age AS BIGINT) AS age, is_active, address, phone_numbers, tier,
       signup_date, timezone('UTC', last_login) AS last_login, credit_cents
FROM user_profiles
"""


# Fields that loads of different tables are checked for.
LOOKUP_PATHS = ["id", "name", "age", "timestamp", "phone_numbers", "contacts.value", "resource.labels.bucket_name",
                "personalInfo", "personalInfo.first_name", "personalInfo.bankDetails.account.ifsc", "personalInfo.salary",
                "meta.`ingest.batch`"]


def schema_path_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse type and mode of chosen field paths in every project table, NULL where a table lacks the field."""
    found = nested.lookup_fields({t: read_table(spark, data_dir, t).schema for t in PROJECT_TABLES}, LOOKUP_PATHS)
    return spark.createDataFrame(found, "table_name string, field_path string, type string, mode string")
