"""Near-duplicate detection using SimHash and Golay-code blocking keys.

Texts are scanned once to compute fingerprints. Fingerprints are deduplicated first, so exact
duplicates add no further cost. Distinct fingerprints are self-joined on their fuzzy keys, candidate
pairs are verified by Hamming distance, and the resulting edges form connected components.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode_outer,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tiffin.execution import pinned
from tiffin.llm import golay
from tiffin.llm.components import EDGES_SCHEMA, UnionFind, find_component_roots
from tiffin.llm.documents import (
    ROW_KEY,
    iter_text_chunks,
    apply_text_udf,
    semi_join_documents,
    unused_column_name,
    text_hash,
    anti_join_documents,
)
from tiffin.operators.joins import Lookup
from tiffin.shipping import ship_library

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BUCKET_ROWS = 4096

_SEED = 42
_KEYED_SCHEMA = "key bigint, fingerprint bigint"
_FINGERPRINTS_PER_BATCH = 1000
_KEYS_PER_PASS = 500_000

# These two settings only affect how work is distributed, never which pairs are found. A bucket
# outside the largest _SPLIT_BUCKETS holds under 1/100,000 of the keys and is compared unsplit.
_SPLIT_BUCKETS = 100_000
_SAMPLED_ROWS_PER_BLOCK = 64


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is 1 if it is set in the XXH64
    of more than half of the shingles, counting duplicates. A text with fewer than ``shingle_words``
    words is treated as a single shingle. A text with no words has fingerprint 0.
    """
    bit_counts = np.zeros(64, np.uint64)
    num_shingles = 0
    for chunk in _shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, chunk, repeat(_SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. ``component_id`` is
    the smallest ``doc_id`` in the connected component, including the document's own. Null, empty
    and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved.
    Rows with a null id are matched too; a component with only such rows has a null ``component_id``.
    """
    grouped = _assign_groups(documents, shingle_words, max_distance)
    duplicate_groups = (
        grouped.groupBy("group")
        .agg(F.min("doc_id").alias("smallest"), F.count("*").alias("rows"))
        .filter("rows > 1")
        .drop("rows")
    )
    with_min_id = Lookup.measured(pinned(duplicate_groups), "group").join(
        grouped, spread_by=ROW_KEY
    )
    component_id = coalesce("smallest", "doc_id")
    return with_min_id.select(
        "doc_id", "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, with all its columns.

    The row with the smallest ``doc_id`` is kept, with null ids sorting last. Ties are broken by
    text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    grouped = _assign_groups(documents, shingle_words, max_distance)
    sort_key = struct(isnull("doc_id").alias("unnamed"), *ROW_KEY)
    canonical_keys = (
        grouped.groupBy("group")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("rows"))
        .filter("rows > 1")
        .selectExpr(
            "group", "first.doc_id AS first_id", "first.text_hash AS first_hash"
        )
    )
    is_canonical = expr("doc_id <=> first_id AND text_hash = first_hash")
    group_members = Lookup.measured(pinned(canonical_keys), "group").join(
        grouped, "inner", ROW_KEY
    )
    key_counts = group_members.groupBy(*ROW_KEY, is_canonical.alias("stays")).count()
    duplicate_keys = pinned(key_counts.filter("NOT stays OR count > 1"))

    unique_docs = anti_join_documents(documents, duplicate_keys)
    repeated_canonical_keys = duplicate_keys.filter("stays")
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    rank_column = unused_column_name(documents)
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", text_hash()).orderBy("doc_id")
    )
    deduplicated = (
        semi_join_documents(documents, repeated_canonical_keys)
        .withColumn(rank_column, row_number)
        .filter(f"{rank_column} = 1")
    )
    return unique_docs.union(deduplicated.drop(rank_column))


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return edges connecting all ``fingerprint`` values within Hamming distance ``max_distance``.

    This is a sort-merge self-join on the fuzzy keys. Each task verifies its candidates and emits
    only a spanning forest, so a large near-duplicate cluster never produces all pairwise edges.
    To handle skew, buckets with more than about ``bucket_rows`` rows are split into blocks, and
    each pair of blocks is compared in a separate task.
    """
    spark = fingerprints.sparkSession
    ship_library(spark)
    # Use a fixed partition count: the input looks small to Spark, but expands about 100x.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct_fingerprints = pinned(fingerprints.select("fingerprint").distinct())
    with_keys = partial(_with_keys, max_distance=max_distance)

    sample_fraction = min(1.0, _SAMPLED_ROWS_PER_BLOCK / bucket_rows)
    skewed_keys = (
        distinct_fingerprints.sample(sample_fraction, _SEED)
        .mapInArrow(with_keys, _KEYED_SCHEMA)
        .groupBy("key")
        .agg(ceil(F.count("*") / sample_fraction / bucket_rows).alias("blocks"))
        .filter("blocks > 1")
        .orderBy(desc("blocks"), "key")
        .limit(_SPLIT_BUCKETS)
    )
    block = pmod(xxhash64("fingerprint"), "blocks")
    other_block = col("other")
    block_pair_key = xxhash64(
        "key", least(block, other_block), greatest(block, other_block)
    )
    bucket_key = when(isnull("blocks"), col("key")).otherwise(block_pair_key)
    return (
        distinct_fingerprints.repartition(num_partitions, "fingerprint")
        .mapInArrow(with_keys, _KEYED_SCHEMA)
        .join(broadcast(skewed_keys), "key", "left")
        .withColumn("other", explode_outer(sequence(lit(0), col("blocks") - 1)))
        .filter(isnull("blocks") | (block != other_block))
        .select(bucket_key.alias("key"), "fingerprint")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(partial(_join_buckets, max_distance=max_distance), EDGES_SCHEMA)
    )


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``group`` (its component's minimum fingerprint)."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("A shingle needs a word, and a distance cannot be negative")
    simhash = partial(fingerprint, shingle_words=shingle_words)
    fingerprint_column = apply_text_udf(documents.sparkSession, simhash, pa.int64())
    fingerprints = pinned(
        documents.select("doc_id", text_hash(), fingerprint_column.alias("fingerprint"))
    )
    roots = find_component_roots(
        find_near_duplicate_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    with_roots = Lookup.measured(roots, "fingerprint").join(
        fingerprints, spread_by=ROW_KEY
    )
    return with_roots.select(
        *fingerprints.columns, coalesce("root", "fingerprint").alias("group")
    )


def _shingles(text: bytes, size: int) -> Iterator[Iterable[bytes]]:
    words, is_short = [], True
    for chunk in iter_text_chunks(text):
        words += chunk.lower().split()
        if len(words) >= size:
            yield map(b" ".join, zip(*(words[start:] for start in range(size))))
            words, is_short = words[len(words) - size + 1 :], False
    if words and is_short:
        yield [b" ".join(words)]


def _with_keys(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _FINGERPRINTS_PER_BATCH):
            fingerprints = (
                batch["fingerprint"].slice(start, _FINGERPRINTS_PER_BATCH).to_numpy()
            )
            keys, key_fingerprints = golay.fuzzy_keys(fingerprints, max_distance)
            yield pa.record_batch({"key": keys, "fingerprint": key_fingerprints})


def _join_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Self-join each bucket and yield the verified edges. Input must be sorted by key.

    The last bucket of a pass may be incomplete, so it is carried over to the next pass.
    """
    keys = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        keys = np.concatenate([keys, batch["key"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        if len(keys) >= _KEYS_PER_PASS:
            tail_start = np.searchsorted(keys, keys[-1])
            yield _verify_candidate_pairs(
                keys[:tail_start], fingerprints[:tail_start], max_distance
            )
            keys = keys[tail_start:]
            fingerprints = fingerprints[tail_start:]
    yield _verify_candidate_pairs(keys, fingerprints, max_distance)


def _verify_candidate_pairs(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs in each bucket by increasing offset; return a spanning forest of matches."""
    sizes = np.unique(keys, return_counts=True)[1]
    fingerprints = fingerprints[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    bits = fingerprints.view(np.uint64)
    union_find = UnionFind(fingerprints)
    indices = np.arange(len(fingerprints))
    for offset in count(1):
        indices = indices[indices + offset < bucket_ends[indices]]
        if not len(indices):
            return union_find.links()
        matches = indices[
            np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= max_distance
        ]
        union_find.join(matches, matches + offset)
