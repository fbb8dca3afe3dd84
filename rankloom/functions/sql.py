"""Functions of this library that SQL text can call by name."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Signature and result of each function; a null argument gives null.
SQL_FUNCTIONS = {
    "text_length(text STRING) RETURNS BIGINT": "char_length(text)",
    "year_weight(year INT) RETURNS DOUBLE": "1 / (1 + exp(5 - 10 * (year - 1950) / 68D))",
}


def register_functions(spark: SparkSession) -> None:
    """Add the functions to the session's catalog; Spark plans them into the query like built-in ones."""
    for signature, result in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {result}")
