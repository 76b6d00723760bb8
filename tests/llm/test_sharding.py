import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_intact,
    random_text,
)
from tests.support import rows_of, read_table_rows
from tiffin.execution import pinned
from tiffin.llm import queries
from tiffin.llm.sharding import assign_shards, plan_shards, write_shards


def reference_min_capacity(sizes: list[int], num_shards: int) -> int:
    """Compute the minimum shard capacity by dynamic programming over the last split point."""
    prefix_sums = best = np.array([0, *accumulate(sizes)])
    for _ in range(num_shards - 1):
        prefixes = enumerate(prefix_sums, 1)
        best = np.array(
            [
                np.maximum(best[:n], total - prefix_sums[:n]).min()
                for n, total in prefixes
            ]
        )
    return best[-1]


def shard_sizes(index: list[dict]) -> list[int]:
    """Return each shard's total size, asserting that shard and slot ids are contiguous from 0."""
    rows_by_shard = defaultdict(list)
    for row in index:
        rows_by_shard[row["shard"]].append(row)
    assert sorted(rows_by_shard) == list(range(len(rows_by_shard)))
    for rows in rows_by_shard.values():
        assert sorted(row["slot"] for row in rows) == list(range(len(rows)))
    return [sum(row["size"] for row in rows) for rows in rows_by_shard.values()]


@pytest.mark.parametrize(
    "shards, hash_bits", [(1, 64), (3, 64), (16, 64), (40, 50), (5, 30)]
)
def test_plan_minimizes_max_shard_size(spark, shards, hash_bits):
    rng = random.Random(shards)
    hashes = sorted(
        {rng.getrandbits(hash_bits) - 2 ** (hash_bits - 1) for _ in range(3000)}
    )
    sizes = [int(rng.paretovariate(1.5) * 50) for _ in hashes]
    sizes_df = pinned(
        spark.createDataFrame(zip(hashes, sizes), "text_hash bigint, size bigint")
    )
    plan = plan_shards(sizes_df, shards)
    size_by_shard = dict(
        sizes_df.groupBy(plan.shard_of(col("text_hash"))).sum("size").collect()
    )
    assert sorted(size_by_shard) == list(range(shards))
    assert (
        plan.capacity
        == max(size_by_shard.values())
        == reference_min_capacity(sizes, shards)
    )


def test_corpus_shards_are_balanced_and_colocate_duplicates(spark, corpus):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(corpus, "documents")
    }
    index = rows_of(queries.shard_index(spark, corpus))
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in index
    ) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert len({(texts[row["doc_id"]], row["shard"]) for row in index}) == len(
        set(texts.values())
    )
    assert {(row["law"], row["grown_shard"]) for row in index} == {("bytes", None)}
    max_group_size = max(
        (len(text) + 1) * n for text, n in Counter(texts.values()).items()
    )
    sizes = shard_sizes(index)
    assert len(sizes) == 16 and max(sizes) - min(sizes) <= max_group_size


def test_skewed_key_leaves_other_shards_balanced(spark):
    rows = [(n, random_text(n if n % 3 else 0, 10)) for n in range(3000)]
    sizes = sorted(
        shard_sizes(
            rows_of(assign_shards(spark.createDataFrame(rows, DOCUMENTS_SCHEMA), 16))
        )
    )
    assert len(sizes) == 16 and sizes[-1] == 1000 * 60 and sizes[-2] < 1.3 * sizes[1]


def test_edge_case_rows_are_indexed_and_written_in_slot_order(odd_documents, tmp_path):
    index = rows_of(assign_shards(odd_documents, 16))
    assert sum(shard_sizes(index)) == sum(
        len((text or "").encode()) + 1 for _, text in EDGE_CASE_ROWS
    )
    assert {row["text_crc32"] for row in index if row["size"] == 1} == {0}

    write_shards(odd_documents, str(tmp_path / "shards"), 16)
    for shard in {row["shard"] for row in index}:
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        written_rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        expected = sorted(
            (row["slot"], row["doc_id"]) for row in index if row["shard"] == shard
        )
        assert list(enumerate(row["doc_id"] for row in written_rows)) == expected
        assert_conflicting_columns_intact(written_rows)


def test_empty_input_returns_no_rows(no_documents):
    assert assign_shards(no_documents, 16).isEmpty()
