"""Schemas and a reader for the Parquet tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyrec import filesystem

SURVEY_SCHEMA = (
    "respondent bigint, country string, salary string, salary_type string, currency string, "
    "employment string, years_worked string, job_roles string, remarks string"
)
RATINGS_SCHEMA = "user_id string, item_id string, rating double"
EVENTS_SCHEMA = (
    "event_id bigint, user_id string, item_id string, rating double, event_kind string, "
    "rated_at timestamp_ntz, arrived_at timestamp_ntz"
)
LINES_SCHEMA = "line_id bigint, file_name string, raw_line string"

SCHEMAS = {
    "survey_responses": SURVEY_SCHEMA,
    "survey_lines": LINES_SCHEMA,
    "ratings_train": RATINGS_SCHEMA,
    "ratings_test": RATINGS_SCHEMA,
    "rating_events": EVENTS_SCHEMA,
    "rating_lines": LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return filesystem.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
