"""End-to-end corpus pipeline tests. The documents defined here, insults included, are synthetic."""

from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_intact,
    count_id_text_pairs,
    random_text,
    sha256,
    with_conflicting_columns,
)
from tests.support import rows_of, read_table_rows
from tiffin.execution import pinned
from tiffin.llm.queries import read_table


def test_each_stage_removes_only_expected_content(spark, corpus):
    footer = random_text(100, 60)
    question = read_table_rows(corpus, "benchmark")[0]["text"]
    toxic = (20, f"{random_text(20, 50)} you worthless idiot, you stupid clown")
    with_footer = [(n, f"{random_text(n, 80)}\n{footer}") for n in range(21, 26)]
    original = (30, random_text(30, 3000))
    near_duplicate = (31, random_text(30, 3000).upper() + " more")
    contaminated = (40, f"{random_text(40, 30)} {question} {random_text(41, 30)}")
    rows = [
        *EDGE_CASE_ROWS,
        toxic,
        *with_footer,
        original,
        near_duplicate,
        contaminated,
    ]
    expected_changes = [
        ([toxic], []),
        (with_footer[:-1], [(n, random_text(n, 80)) for n in range(21, 25)]),
        ([near_duplicate, *(EDGE_CASE_ROWS[i] for i in (1, 2, 4, 7, 9))], []),
        ([contaminated], []),
    ]

    docs_df, expected = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    ), Counter(rows)
    *cleaning_stages, (_, tokenise) = corpus_pipeline.STAGES
    for (name, stage), (removed, added) in zip(
        cleaning_stages, expected_changes, strict=True
    ):
        input_dtypes = docs_df.dtypes
        docs_df = pinned(stage(spark, docs_df, corpus))
        expected = expected - Counter(removed) + Counter(added)
        assert (
            docs_df.dtypes == input_dtypes
            and count_id_text_pairs(rows_of(docs_df)) == expected
        ), name

    tokenised_rows = rows_of(tokenise(spark, docs_df, corpus))
    assert Counter(
        (row["doc_id"], row["decoded_sha256"]) for row in tokenised_rows
    ) == Counter((doc_id, sha256(text or "")) for doc_id, text in expected)
    assert_conflicting_columns_intact(tokenised_rows)


def test_pipeline_handles_empty_tables(spark, corpus, tmp_path):
    for name in "documents", "labels", "benchmark":
        read_table(spark, corpus, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    tokenised_df = corpus_pipeline.run(spark, str(tmp_path))
    assert tokenised_df.isEmpty() and {"doc_id", "source", "token_ids"} <= set(
        tokenised_df.columns
    )
