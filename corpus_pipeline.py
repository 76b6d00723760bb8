"""Filter toxic content, deduplicate, decontaminate and tokenise a document corpus.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is materialized to shared storage, so losing an executor only reruns that executor's tasks.

Text is never truncated, and null text is treated as empty. Rows with a null id are processed like
any other. Duplicate rows are handled identically until the third stage deduplicates them. Extra
columns pass through, nulls included, unless the last stage adds a column of the same name. Empty
input gives empty output. If the labels or benchmark table is empty, its stage drops no rows.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tiffin.execution import pinned
from tiffin.folders import temporary_folder
from tiffin.llm.decontamination import drop_leaks
from tiffin.llm.line_dedup import drop_shared_lines
from tiffin.llm.queries import (
    read_documents,
    read_table,
    toxicity_model,
    with_token_digests,
)
from tiffin.llm.simhash import drop_near_duplicates
from tiffin.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more. Null and empty texts are kept."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by five or more documents from all but one. No rows are dropped."""
    return drop_shared_lines(docs, with_counts=False)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and their digests. Null text produces no tokens."""
    return with_token_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_level_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages using the ``documents``, ``labels`` and ``benchmark`` tables in ``sf_dir``.

    Each stage's output is deleted once the next is written, so at most two are stored at a time.
    """
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with ExitStack() as previous_stack:
        for name, stage in cleaning_stages:
            with ExitStack() as current_stack:
                stage_dir = current_stack.enter_context(temporary_folder(spark, name))
                docs = pinned(stage(spark, docs, sf_dir), stage_dir)
                previous_stack.close()
                previous_stack.push(current_stack.pop_all())
        return pinned(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline and write its result as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the tokenised documents")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
