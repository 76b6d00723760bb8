import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length, lit

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_intact,
    run_corpus_sql,
    count_id_text_pairs,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows_of
from tiffin.llm import queries
from tiffin.llm.line_dedup import drop_shared_lines, drop_shared_lines_of_batch
from tiffin.llm.line_runs import LineRunStore


def normalize_line(line: str) -> str:
    return line.encode().strip().lower().decode()


@pytest.mark.parametrize("batches", [1, 7])
def test_matches_brute_force_regardless_of_batch_count(spark, batches):
    rng = random.Random(1)
    base_lines = [
        f"{word}{n}" for word in ("Line", "LINE", "Él", "él", "ab") for n in range(25)
    ]
    padding = ["", "", " ", "\t\r", "\x0b\x0c", " "]
    lines_by_doc = {
        doc_id: [
            rng.choice(padding) + rng.choice(base_lines) + rng.choice(padding)
            for _ in range(12)
        ]
        for doc_id in rng.sample(range(-100, 100), 60)
    }
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    canonical_ids = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 4 and len(ids) >= 5
    }

    expected = []
    for doc_id, lines in sorted(lines_by_doc.items()):
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize_line(line), doc_id) == doc_id
        ]
        expected.append(
            (doc_id, "\n".join(retained_lines), 12, 12 - len(retained_lines))
        )
    rows = [(doc_id, "\n".join(lines)) for doc_id, lines in lines_by_doc.items()]
    deduped_df = drop_shared_lines(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), 4, 5, batches
    )
    assert canonical_ids and sorted(deduped_df.collect()) == expected


def test_corpus_line_dedup_matches_reference_sql(spark, corpus):
    deduped_df = queries.shared_line_removal(spark, corpus)
    assert_same_rows(
        rows_of(deduped_df), run_corpus_sql(corpus, queries.SHARED_LINE_REMOVAL_SQL)
    )
    assert "hashpartitioning" not in get_physical_plan(deduped_df)


@pytest.mark.parametrize("broadcast_threshold", ["10MB", "-1"])
def test_handles_edge_case_rows(spark, settings, broadcast_threshold):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold})
    long_text = "\n".join(["shared", "own"] * 50_000)
    input_rows = [
        (10, "shared"),
        (11, long_text),
        (12, "shared\nshared"),
        (None, "a\nshared"),
    ]
    expected_rows = [
        (10, ""),
        (11, "\n".join(["own"] * 50_000)),
        (12, "shared\nshared"),
        (None, "a"),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_ROWS + input_rows, DOCUMENTS_SCHEMA)
    )
    docs_df = docs_df.withColumns({"n_chars": length("text"), "n_lines": lit("stale")})

    rows = rows_of(drop_shared_lines(docs_df, min_length=4, min_documents=2, batches=2))
    assert count_id_text_pairs(rows) == Counter(EDGE_CASE_ROWS + expected_rows)
    assert all(
        row["n_chars"] == len(row["text"]) for row in rows if row["text"] is not None
    )
    assert {
        (row["n_lines"], row["n_dropped"]) for row in rows if row["text"] is None
    } == {(1, 0)}
    assert_conflicting_columns_intact(rows)


def test_empty_input_returns_no_rows(no_documents):
    assert drop_shared_lines(no_documents).isEmpty()


def test_incremental_dedup_compacts_runs_and_handles_restarts_and_replays(
    spark, tmp_path
):
    def process_batch(batch_no: int) -> tuple[str, list[int]]:
        store = LineRunStore(spark, str(tmp_path / "line runs"), runs_per_level=2)
        batch_df = spark.createDataFrame(
            [(batch_no, f"footer\nbody {batch_no}")], DOCUMENTS_SCHEMA
        )
        deduped_df = drop_shared_lines_of_batch(
            batch_df, store, batch_no, min_length=1, min_documents=3
        )
        return deduped_df.first().text, [len(level) for level in store.levels]

    assert process_batch(0) == ("footer\nbody 0", [1])
    assert process_batch(1) == process_batch(1) == ("footer\nbody 1", [0, 1])
    assert process_batch(2) == ("body 2", [1, 1])
    assert process_batch(3) == ("body 3", [0, 0, 1])
    totals_df = (
        LineRunStore(spark, str(tmp_path / "line runs")).totals().drop("line_hash")
    )
    assert sorted(totals_df.collect()) == [(1, 0), (1, 1), (1, 2), (1, 3), (4, 0)]


def test_anti_join_does_not_shuffle_or_sort_stored_runs(spark, tmp_path, settings):
    settings({"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"})
    lines_df = spark.range(30).selectExpr(
        "id AS doc_id", "unhex(md5(string(id))) AS line_hash"
    )
    store = LineRunStore(spark, str(tmp_path))
    store.add_batch(0, lines_df.filter("doc_id < 10"))
    store.add_batch(1, lines_df.filter("doc_id >= 20"))

    unseen_df = store.unseen(lines_df)
    plan = get_physical_plan(unseen_df)
    assert plan.count("SortMergeJoin") == plan.count("LeftAnti") == 2
    assert plan.count("Exchange") == plan.count("Sort [") == 1
    assert sorted(row.doc_id for row in unseen_df.collect()) == list(range(10, 20))
