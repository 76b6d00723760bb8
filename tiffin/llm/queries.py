"""Queries that run each operator with production settings on a directory of corpus tables.

Each query takes ``(spark, sf_dir)`` and reads full tables from ``<sf_dir>/<table>.parquet``. Long
outputs are reported as digests. ``<QUERY>_SQL`` constants hold the equivalent DuckDB SQL.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    floor,
    format_string,
    lit,
    sha2,
    size,
    transform,
    when,
)

from tiffin import folders
from tiffin.execution import create_literal_df
from tiffin.llm.bpe import Vocabulary, encode_documents
from tiffin.llm.decontamination import flag_leaks
from tiffin.llm.documents import text_or_empty
from tiffin.llm.labels import is_held_out
from tiffin.llm.line_dedup import drop_shared_lines
from tiffin.llm.quality import score_quality
from tiffin.llm.sharding import assign_shards
from tiffin.llm.simhash import near_duplicate_groups
from tiffin.llm.top_k import top_inner_products
from tiffin.llm.toxicity import ToxicityModel, fit_toxicity
from tiffin.llm.url_filter import ALLOW, BLOCK, classify_urls

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
URL_RULES = (
    {"verdict": BLOCK, "host": "net", "path": "/"},
    {"verdict": ALLOW, "host": "example.net", "path": "/en/"},
    {"verdict": BLOCK, "host": "example.com", "path": "/de/"},
    {"verdict": ALLOW, "host": "org", "path": "/fr/"},
)
NEIGHBOURS = 20
QUERY_STRIDE = 20
QUANTISATION_STEPS = 64
SHARDS = 16

_SMALL_INPUT_BYTES = 64 << 20


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all documents, repartitioning small inputs with few files to avoid idle cores."""
    documents = read_table(spark, sf_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    has_few_files = len(documents.inputFiles()) < parallelism
    if (
        has_few_files
        and folders.size_bytes(spark, f"{sf_dir}/documents.parquet")
        < _SMALL_INPUT_BYTES
    ):
        return documents.repartition(parallelism)
    return documents


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, sf_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train the toxicity classifier, excluding held-out labels."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_table(spark, sf_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    scored = toxicity_model(spark, sf_dir).score(read_documents(spark, sf_dir))
    return scored.select(*_prediction_columns(col("toxicity")))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, overall and per feature view."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    scored = score_quality(read_documents(spark, sf_dir), train_labels)
    return scored.select(
        *_prediction_columns(col("score")), "content_score", "metadata_score"
    )


def _prediction_columns(score: Column) -> list[Column]:
    predicted = (score >= 0.5).cast("int").alias("predicted")
    return [
        col("doc_id"),
        is_held_out().alias("held_out"),
        score.alias("score"),
        predicted,
    ]


def with_token_digests(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, a token count, and digests of the ids and decoded text."""
    vocabulary = Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
    token_ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    digests = {
        "n_tokens": size("token_ids").cast("bigint"),
        "ids_sha256": sha2(token_ids_csv, 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    encoded = encode_documents(documents, vocabulary, also_decode=True)
    return encoded.withColumns(digests).drop("decoded")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests."""
    documents = read_documents(spark, sf_dir).select("doc_id", "text")
    return with_token_digests(documents).drop("token_ids")


def shared_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, returning counts and digests."""
    cleaned = drop_shared_lines(read_documents(spark, sf_dir))
    text_digest = sha2(text_or_empty(), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", text_digest)


SHARED_LINE_REMOVAL_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed
    WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT doc_id, line, line_no, coalesce(keeper <> doc_id, false) AS dropped
    FROM keyed LEFT JOIN shared USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by ``URL_RULES``. Unmatched pages are allowed."""
    rules = create_literal_df(spark, URL_RULES, dict.fromkeys(URL_RULES[0], "string"))
    classified = classify_urls(read_table(spark, sf_dir, "pages"), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), parsed AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed p LEFT JOIN rules r
    ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by quantised inner product."""
    vector = transform("embedding", _quantise)
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", vector.alias("vector")
    )
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return top_inner_products(queries, vectors, NEIGHBOURS)


def _quantise(component: Column) -> Column:
    """Quantise a component. Non-finite values become null, as ``floor`` would turn NaN into 0."""
    scaled = component.cast("double") * QUANTISATION_STEPS
    return when(F.abs(scaled) < float("inf"), floor(scaled))


NEAREST_EMBEDDINGS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS vector
    FROM usable
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, coalesce(list_sum(list_transform(
        list_zip(q.vector, c.vector), lambda pair: pair[1] * pair[2])), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 20
"""


def shard_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 size-balanced shards, co-locating identical texts."""
    return assign_shards(read_table(spark, sf_dir, "documents"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the longest match."""
    documents = read_documents(spark, sf_dir).select("doc_id", "text")
    return flag_leaks(documents, read_table(spark, sf_dir, "benchmark")).drop("text")
