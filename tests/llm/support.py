"""Test helpers, synthetic text and edge-case rows that every operator must handle."""

import hashlib
import random
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
TABLES = ("documents", "embeddings", "pages", "benchmark", "labels", "conversations")

# Column names that the operators use internally, or that Spark would parse as a nested field.
CONFLICTING_COLUMNS = (
    "text_hash group key label words tokens template start line line_no keeper dropped content "
    "count place copy cell flag size end _spare_0 _salt _range a.b"
).split()


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bdfklmnprstaeiou", k=5)) for _ in range(num_words)
    )


LONG_TEXT = random_text(0, 200_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, random_text(4, 30)),
    (4, random_text(4, 30)),
    (5, random_text(5, 30)),
    (5, random_text(6, 30)),
    (None, random_text(5, 30)),
    (None, random_text(7, 30)),
    (None, None),
    (6, LONG_TEXT),
    (7, "Ünï\0code 🍜 ÀB"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_intact(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def count_id_text_pairs(rows: list[dict]) -> Counter:
    return Counter((row["doc_id"], row["text"]) for row in rows)


def sha256(content: str) -> str:
    return hashlib.sha256(content.encode()).hexdigest()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_corpus_sql(sf_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{sf_dir}/{name}.parquet").create_view(name)
        result = connection.execute(query)
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]
