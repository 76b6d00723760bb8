"""Spark catalog views that expose the published tables to SQL users and dashboards."""

from collections.abc import Sequence
from typing import TypedDict

from pyspark.sql import SparkSession

from tiffin import folders
from tiffin.schemas import Fields


class JoinedColumns(TypedDict):
    """The ``columns`` joined at read time from a lookup ``table`` with one row per ``key``."""

    table: str
    key: str
    columns: list[str]


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create the namespace if it does not exist. It only has views, so its location stays empty."""
    spark.sql(f'CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION r"{location}"')


def create_or_replace_view(spark: SparkSession, view_name: str, query: str) -> None:
    """Create or replace a view in a single statement."""
    spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")


def build_join_sql(base_sql: str, lookup_sql: str, join_spec: JoinedColumns) -> str:
    """Build a query that left-joins the lookup columns in ``join_spec`` onto the base query."""
    columns = ", ".join(f"other.{column}" for column in join_spec["columns"])
    key = join_spec["key"]
    join_clause = (
        f"({base_sql}) own LEFT JOIN ({lookup_sql}) other ON own.{key} = other.{key}"
    )
    return f"SELECT own.*, {columns} FROM {join_clause}"


def build_parquet_sql(schema: Fields, base_path: str, subdirs: Sequence[str]) -> str:
    """Build a query that reads the Parquet folders ``subdirs`` under ``base_path``."""
    if subdirs:
        exprs = schema
        path_glob = f"{folders.unglobbed(base_path)}/{{{','.join(subdirs)}}}"
        source_clause = f'FROM parquet.`{path_glob}` WITH (basePath = r"{base_path}")'
    else:
        exprs, source_clause = ["NULL"] * len(schema), "LIMIT 0"
    columns = (
        f"CAST({expr} AS {dtype}) AS {name}"
        for expr, (name, dtype) in zip(exprs, schema.items())
    )
    return f"SELECT {', '.join(columns)} {source_clause}"
