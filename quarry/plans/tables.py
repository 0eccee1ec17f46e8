"""Table jobs over the raw connection and heart examination tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import tables as T
from quarry.session import read_table

# Zero-based positions fetched by the positional jobs (also the start rows of k-means).
START_POSITIONS = [1, 2, 22, 100]


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and each column's position, name, type and role for connections."""
    return T.table_profile(read_table(spark, data_dir, "connections"))


def drop_symbolic(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.drop_symbolic(read_table(spark, data_dir, "heart_exams"))


def drop_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.drop_numeric(read_table(spark, data_dir, "heart_exams"))


def select_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight connection attributes that are mined for associations, in their order."""
    names = ["protocol_type", "service", "flag", "land", "logged_in", "is_host_login", "is_guest_login", "class"]
    return T.select_attributes(read_table(spark, data_dir, "connections"), names)


def rows_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections at positions 1, 2, 22 and 100 in conn_id order."""
    return T.rows_at(read_table(spark, data_dir, "connections"), START_POSITIONS, ["conn_id"])


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten heart examinations by exam_id."""
    return T.first_rows(read_table(spark, data_dir, "heart_exams"), ["exam_id"], 10)


def update_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cholesterol recorded as 0 means 'not measured': make it null."""
    heart = read_table(spark, data_dir, "heart_exams")
    return T.update_attribute(heart, "cholesterol", F.col("cholesterol") == 0, None)


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.sample_rows(read_table(spark, data_dir, "connections"), 0.1, seed=10)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.train_test_split(read_table(spark, data_dir, "connections"), (0.9, 0.1), seed=10)


def replicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.replicate_rows(read_table(spark, data_dir, "heart_exams"), 5)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.distinct_rows(read_table(spark, data_dir, "connections"))


def replicate_then_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.replicate_then_distinct(read_table(spark, data_dir, "connections"), 5)


# DuckDB statements of what the jobs above return, over the tables as views.

DROP_SYMBOLIC_SQL = """
    SELECT exam_id, age, resting_bp, cholesterol, fasting_sugar, max_hr, oldpeak, vessels, diagnoza
    FROM heart_exams
"""

DROP_NUMERIC_SQL = """
    SELECT sex, chest_pain, rest_ecg, exercise_angina, slope, thal FROM heart_exams
"""

ROWS_AT_SQL = """
    SELECT * FROM (
        SELECT (ROW_NUMBER() OVER (ORDER BY conn_id) - 1)::BIGINT AS position, * FROM connections
    ) WHERE position IN (1, 2, 22, 100)
"""

FIRST_ROWS_SQL = "SELECT * FROM heart_exams ORDER BY exam_id LIMIT 10"

UPDATE_ATTRIBUTE_SQL = """
    SELECT * REPLACE (CASE WHEN cholesterol = 0 THEN NULL ELSE cholesterol END AS cholesterol)
    FROM heart_exams
"""

REPLICATE_ROWS_SQL = "SELECT h.* FROM heart_exams AS h, range(5) AS copies(i)"

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM connections"

REPLICATE_THEN_DISTINCT_SQL = """
    SELECT COUNT(*)::BIGINT AS n_input, (5 * COUNT(*))::BIGINT AS n_replicated,
           (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM connections))::BIGINT AS n_distinct
    FROM connections
"""
