"""URL filter tests. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import array, concat, lit, xxhash64

from tests.llm.support import (
    assert_conflicting_columns_intact,
    run_corpus_sql,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, select_columns, rows_of
from tiffin.llm import queries
from tiffin.llm.digest_array import DigestArray
from tiffin.llm.url_filter import MAX_ARRAY_BYTES, classify_urls

RULES_SCHEMA = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "a.b/x",
    "://",
    "http://A.B",
    "http://a.b?x=/x",
    "http://a.b#/x",
    "http://a.b:80/x",
    "http://É.b/x\n/y?u=http://c/",
    "http://.b./x",
    "http://" + "a." * 50_000 + "b/" + "x" * 100_000,
]


def reference_verdict(url: str | None, rules: list[tuple]) -> dict:
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return {"url": url, "host": host, "path": path, "rule": rule, "verdict": verdict}


@pytest.mark.parametrize("max_array_bytes", [MAX_ARRAY_BYTES, 0])
def test_random_and_edge_case_url_verdicts_match_brute_force(spark, max_array_bytes):
    rng = random.Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/x", "/X", "/", "/é"], k=rng.randint(0, 3)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("b", "x", "block"),
        ("a", "/", None),
    ]
    urls = [
        "https://" + "".join(generate_host_and_path()) for _ in range(600)
    ] + 2 * EDGE_CASE_URLS
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(url,) for url in urls], "url string")
    )
    pages_df = pages_df.withColumns({"host": lit(1), "verdict": lit(2)})

    rules_df = spark.createDataFrame(rules + invalid_rules, RULES_SCHEMA)
    actual = rows_of(classify_urls(pages_df, rules_df, max_array_bytes=max_array_bytes))
    expected = [reference_verdict(url, rules) for url in urls]
    assert_same_rows(select_columns(actual, expected[0]), expected)
    assert_conflicting_columns_intact(actual)


def test_digest_collisions_are_resolved_by_comparing_keys(spark):
    entries_df = spark.range(0, 400, 2).selectExpr(
        "concat('é', id) AS key", "id % 4 = 0 AS flag"
    )
    digest_array = DigestArray.build(
        entries_df, shards=3, digest=lambda key: xxhash64(key) % 8
    )
    lookup_keys = array(lit("absent"), concat(lit("é"), "id"))
    result_df = digest_array.with_first_found(
        spark.range(400), lookup_keys, "found"
    ).select("id", "found.*")
    assert sorted(result_df.collect()) == [
        (n, None, None) if n % 2 else (n, f"é{n}", n % 4 == 0) for n in range(400)
    ]


def test_url_verdicts_match_reference_sql_without_shuffle(spark, corpus):
    verdicts_df = queries.url_verdicts(spark, corpus)
    assert_same_rows(
        rows_of(verdicts_df), run_corpus_sql(corpus, queries.URL_VERDICTS_SQL)
    )
    assert "Exchange" not in get_physical_plan(
        verdicts_df
    ) and "html" not in get_physical_plan(verdicts_df)


def test_handles_empty_rules_and_empty_pages(spark):
    pages_df = spark.createDataFrame([("http://a.b/",)], "url string")
    rules_df = spark.createDataFrame([("B", None, "allow")], RULES_SCHEMA)
    assert classify_urls(pages_df, rules_df, default="block").first()[-2:] == (
        "b",
        "allow",
    )
    assert classify_urls(pages_df, rules_df.limit(0), default="block").first()[-2:] == (
        None,
        "block",
    )
    assert classify_urls(pages_df.limit(0), rules_df).isEmpty()
