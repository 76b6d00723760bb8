"""Tests for benchmark decontamination. The questions defined here are synthetic."""

import re
from collections import Counter

import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_intact,
    count_id_text_pairs,
    random_text,
    with_conflicting_columns,
)
from tests.support import rows_of, read_table_rows
from tiffin.llm import queries
from tiffin.llm.decontamination import drop_leaks, find_leaks, flag_leaks

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = (
    "{} runs {} {} before lunch and {} runs {} {} after it. "
    "If {} adds another {} {}, how far ahead of {} is {}?"
)
ITEM = QUESTION_TEMPLATE.format(
    "Ada", 5, "km", "Bo", 3, "km", "Ada", 5, "km", "Bo", "she"
)
ITEMS = [
    (1, ITEM),
    (2, "Wie groß ist die kleinste Straße?"),
    (3, " ".join(map(str, range(100, 120)))),
    (4, "too short"),
]
CONTAMINATED_CASES = {
    "unchanged": (ITEM, 1, 0),
    "upper case": (ITEM.upper(), 1, 0),
    "lower case": (ITEM.lower().replace(" ", " \n"), 1, 0),
    "title case": (ITEM.title(), 1, 0),
    "in part": (ITEM[:75], 1, 0),
    "varied": (
        QUESTION_TEMPLATE.format(
            "Éd", 1.5, "ft", "Li", "two", "ft", "Éd", 1.5, "ft", "Li", "he"
        ),
        1,
        10,
    ),
    "short item": ("WIE GROSS IST DIE KLEINSTE STRASSE", 2, 0),
    "only numbers": (", ".join(map(str, range(90, 130))), 3, 0),
}
CLEAN_CASES = {
    "a name splits": QUESTION_TEMPLATE.format(
        "Cy", 7, "m", "Di", 2, "m", "Ed", 7, "m", "Di", "he"
    ),
    "two names merge": QUESTION_TEMPLATE.format(
        "Cy", 7, "m", "Cy", 2, "m", "Cy", 7, "m", "Cy", "he"
    ),
    "a number splits": QUESTION_TEMPLATE.format(
        "Cy", 7, "m", "Di", 2, "m", "Cy", 8, "m", "Di", "he"
    ),
    "a unit splits": QUESTION_TEMPLATE.format(
        "Cy", 7, "m", "Di", 2, "kg", "Cy", 7, "m", "Di", "he"
    ),
    "types differ": QUESTION_TEMPLATE.format(
        7, "Cy", "m", 2, "Di", "m", 7, "Cy", "m", 2, "he"
    ),
    "too little": ITEM[:40],
    "other numbers": " ".join(map(str, range(200, 240))),
    "too short an item": "too short",
}


@pytest.mark.parametrize("broadcast_threshold", ["10MB", "-1"])
def test_flags_only_matches_with_consistent_slots(spark, settings, broadcast_threshold):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold})
    passages = {
        case: passage for case, (passage, *_) in CONTAMINATED_CASES.items()
    } | CLEAN_CASES
    rows = [
        (n, f"{random_text(n, 20)} {passage} {random_text(n + 99, 20)}", case)
        for n, (case, passage) in enumerate(passages.items())
    ]
    docs_df = spark.createDataFrame(rows, f"{DOCUMENTS_SCHEMA}, case string")
    flagged = flag_leaks(
        docs_df, spark.createDataFrame(ITEMS, BENCHMARK_SCHEMA)
    ).collect()
    assert len(flagged) == len(rows)
    assert {
        row.case: (row.item_id, row.changed_slots)
        for row in flagged
        if row.contaminated
    } == {
        case: (item_id, changed_slots)
        for case, (_, item_id, changed_slots) in CONTAMINATED_CASES.items()
    }


def test_corpus_contamination_matches_13_gram_overlap(spark, corpus):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.casefold())
        return set(zip(*(words[start:] for start in range(13))))

    benchmark_ngrams = set().union(
        *(extract_ngrams(item["text"]) for item in read_table_rows(corpus, "benchmark"))
    )
    documents = read_table_rows(corpus, "documents")
    expected = {
        row["doc_id"]: bool(extract_ngrams(row["text"]) & benchmark_ngrams)
        for row in documents
    }
    flagged_df = queries.benchmark_leaks(spark, corpus).select("doc_id", "contaminated")
    assert any(expected.values()) and dict(flagged_df.collect()) == expected


def test_handles_edge_case_documents_and_benchmark_items(spark):
    contaminated_rows = [
        (4, ITEM),
        (8, ITEM),
        (8, ITEM),
        (None, ITEM),
        (9, f"{LONG_TEXT} {ITEM} {ITEM}"),
    ]
    clean_rows = [*EDGE_CASE_ROWS, (10, "1," * 100_000), (11, "x" * 100_000)]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(clean_rows + contaminated_rows, DOCUMENTS_SCHEMA)
    )
    items = [(7, ITEM), (3, ITEM), (None, ITEM), (1, None), (2, "")]
    benchmark_df = with_conflicting_columns(
        spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )

    retained_rows = rows_of(drop_leaks(docs_df, benchmark_df))
    assert count_id_text_pairs(retained_rows) == Counter(clean_rows)
    assert_conflicting_columns_intact(retained_rows)
    flagged_rows = rows_of(flag_leaks(docs_df, benchmark_df).filter("contaminated"))
    assert count_id_text_pairs(flagged_rows) == Counter(contaminated_rows)
    assert {(row["item_id"], row["leaked_items"]) for row in flagged_rows} == {(3, 1)}


def test_reports_every_match_offset_for_duplicate_documents(spark):
    text = f"{random_text(1, 3)} {ITEMS[1][1]} {random_text(2, 4)} {ITEMS[1][1]}"
    docs_df = spark.createDataFrame([(1, text), (2, text)], DOCUMENTS_SCHEMA)
    leaks_df = find_leaks(docs_df, spark.createDataFrame(ITEMS, BENCHMARK_SCHEMA))
    assert sorted(
        leaks_df.select("doc_id", "item_id", "first_token", "matched_tokens").collect()
    ) == [(doc_id, 2, first_token, 6) for doc_id in (1, 2) for first_token in (3, 13)]


def test_handles_empty_benchmark_or_documents(spark, no_documents):
    docs_df, benchmark_df = (
        spark.createDataFrame(ITEMS, schema)
        for schema in (DOCUMENTS_SCHEMA, BENCHMARK_SCHEMA)
    )
    assert drop_leaks(docs_df, benchmark_df.limit(0)).count() == len(ITEMS)
    assert flag_leaks(no_documents, benchmark_df).isEmpty()
