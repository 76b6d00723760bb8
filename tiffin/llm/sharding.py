"""Partition a corpus into shards, minimising the size of the largest shard.

Identical texts form a group that is never split. Groups are sorted by text hash, which also
randomises their order, and each shard is a contiguous hash range. A binary search finds the minimum
capacity at which greedy packing fits every group.

The search only needs per-group sizes near potential shard boundaries. Spark therefore aggregates
sizes over hash spans and refines the spans around the boundaries until splitting a span can no
longer reduce the capacity.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, expr, lit, octet_length, xxhash64

from tiffin.execution import pinned
from tiffin.llm.documents import text_hash, text_or_empty
from tiffin.operators.numbering import add_row_numbers

_BITS_PER_PASS = 6
_NEIGHBOUR_SPANS = 8


class _HashSpan(NamedTuple):
    """Totals for the groups whose hashes differ only in the lowest ``free_bits`` bits."""

    first_hash: int
    last_hash: int
    size: int
    rows: int
    free_bits: int


@dataclass(frozen=True)
class ShardPlan:
    """The maximum shard size, and the first hash and row offset of each non-empty shard."""

    capacity: int
    first_hashes: Sequence[int]
    first_rows: Sequence[int]

    def shard_of(self, group_hash: Column) -> Column:
        """Return the shard number for a group's text hash."""
        return F.size(
            F.filter(
                _bigint_array(self.first_hashes[1:]),
                lambda first_hash: first_hash <= group_hash,
            )
        )


def assign_shards(documents: DataFrame, num_shards: int) -> DataFrame:
    """Build the shard index: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    A document's size is its UTF-8 byte length plus one for a separator. Null text is treated as
    empty, with size 1 and checksum 0. Every row gets a unique, consecutive, 0-based slot within its
    shard, including duplicates and rows with a null id. Identical texts are adjacent and ordered by
    id. If there are too few groups, the trailing shards are empty. Text is never shuffled.
    """
    checksum = crc32(text_or_empty()).alias("text_crc32")
    doc_stats = pinned(
        documents.select("doc_id", _document_size(), checksum, text_hash())
    )
    plan = plan_shards(doc_stats, num_shards)
    slot = col("row_no") - 1 - _bigint_array(plan.first_rows)[col("shard")]
    return (
        add_row_numbers(doc_stats, ["text_hash", "doc_id"], "row_no")
        .withColumn("shard", plan.shard_of(col("text_hash")))
        .select("doc_id", "size", "text_crc32", "shard", slot.alias("slot"))
    )


def write_shards(documents: DataFrame, output_dir: str, num_shards: int) -> ShardPlan:
    """Write the documents to a new directory as Parquet, sharded as in :func:`assign_shards`.

    Each shard is a ``shard=<n>`` partition directory. Reading its files in name order gives the
    rows in slot order, so multiple tasks can write a large shard or group.
    """
    plan = plan_shards(
        pinned(documents.select(_document_size(), text_hash())), num_shards
    )
    group_hash = xxhash64(text_or_empty())
    (
        documents.repartitionByRange(group_hash, "doc_id")
        .withColumn("shard", plan.shard_of(group_hash))
        .sortWithinPartitions("shard", group_hash, "doc_id")
        .write.partitionBy("shard")
        .parquet(output_dir)
    )
    return plan


def plan_shards(doc_stats: DataFrame, num_shards: int) -> ShardPlan:
    """Compute the optimal shard boundaries.

    ``doc_stats`` should be materialised and must have a ``text_hash`` and a positive ``size``.
    Each pass collects about a thousand aggregates per shard and narrows spans by a factor of 64.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    spans = sorted(
        _sum_spans(doc_stats, lit(64 - _BITS_PER_PASS - (num_shards - 1).bit_length()))
    )
    while True:
        offsets = list(accumulate((span.size for span in spans), initial=0))
        divisible = {
            i for i, span in enumerate(spans) if span.first_hash != span.last_hash
        }
        capacity = _find_min_capacity(offsets, num_shards, divisible=set())
        # Allowing multi-group spans to split at any byte gives a lower bound on the capacity.
        lower_bound = _find_min_capacity(offsets, num_shards, divisible=divisible)
        if capacity == lower_bound:
            break
        boundaries = (
            bisect_right(offsets, end) - 1
            for end in _greedy_shard_ends(offsets, lower_bound, num_shards, divisible)
        )
        neighbours = {
            i + step
            for i in boundaries
            for step in range(-_NEIGHBOUR_SPANS, _NEIGHBOUR_SPANS + 1)
        }
        spans = _refine_spans(doc_stats, spans, neighbours & divisible)

    starts = _balanced_shard_starts(offsets, capacity, num_shards)
    row_offsets = list(accumulate((span.rows for span in spans), initial=0))
    return ShardPlan(
        capacity,
        [spans[i].first_hash for i in starts],
        [row_offsets[i] for i in starts],
    )


def _find_min_capacity(offsets: list[int], num_shards: int, divisible: set[int]) -> int:
    def is_feasible(capacity: int) -> bool:
        return (
            _greedy_shard_ends(offsets, capacity, num_shards, divisible)[-1]
            == offsets[-1]
        )

    return bisect_left(range(offsets[-1]), True, key=is_feasible)


def _greedy_shard_ends(
    offsets: list[int], capacity: int, num_shards: int, divisible: set[int]
) -> list[int]:
    """Return the end byte offset of each shard under greedy packing."""
    ends = [0]
    for _ in range(num_shards):
        max_end = ends[-1] + capacity
        span_index = bisect_right(offsets, max_end) - 1
        ends.append(max_end if span_index in divisible else offsets[span_index])
    return ends[1:]


def _balanced_shard_starts(
    offsets: list[int], capacity: int, num_shards: int
) -> list[int]:
    """Return the index of the first span in each non-empty shard.

    When one oversized group determines the capacity, greedy packing would leave most shards empty.
    Instead, each shard is sized as evenly as possible while keeping it and all later shards within
    capacity.
    """
    num_spans = len(offsets) - 1
    total_size = offsets[-1]
    earliest_ends = [num_spans]
    for _ in range(num_shards - 1):
        earliest_ends.append(
            bisect_left(offsets, offsets[earliest_ends[-1]] - capacity)
        )
    sizes = {i: offsets[i + 1] - offsets[i] for i in range(num_spans)}
    oversized = {i: size for i, size in sizes.items() if size * num_shards > total_size}

    starts, start = [], 0
    while start < num_spans:
        shards_left = num_shards - len(starts)
        starts.append(start)
        oversized_left = [size for i, size in oversized.items() if i >= start]
        target_offset = offsets[start] + (
            total_size - offsets[start] - sum(oversized_left)
        ) / max(shards_left - len(oversized_left), 1)
        upper_end = bisect_left(offsets, target_offset, start + 1, num_spans)
        nearest_end = min(
            upper_end, upper_end - 1, key=lambda end: abs(offsets[end] - target_offset)
        )
        latest_end = bisect_right(offsets, offsets[start] + capacity) - 1
        start = min(
            max(nearest_end, earliest_ends[shards_left - 1], start + 1), latest_end
        )
    return starts


def _refine_spans(
    doc_stats: DataFrame, spans: list[_HashSpan], span_indices: set[int]
) -> list[_HashSpan]:
    prefixes: dict[int, list[str]] = {}
    for span in (spans[i] for i in span_indices):
        prefixes.setdefault(span.free_bits, []).append(
            f"{span.first_hash >> span.free_bits}L"
        )
    when_clauses = " ".join(
        f"WHEN shiftright(text_hash, {free_bits}) IN ({', '.join(literals)}) "
        f"THEN {max(free_bits - _BITS_PER_PASS, 0)}"
        for free_bits, literals in prefixes.items()
    )
    unchanged_spans = [span for i, span in enumerate(spans) if i not in span_indices]
    return sorted(
        unchanged_spans + _sum_spans(doc_stats, expr(f"CASE {when_clauses} END"))
    )


def _sum_spans(doc_stats: DataFrame, free_bits: Column) -> list[_HashSpan]:
    span_stats = (
        doc_stats.withColumn("free_bits", free_bits)
        .dropna(subset="free_bits")
        .groupBy("free_bits", expr("shiftright(text_hash, free_bits)"))
        .agg(F.min("text_hash"), F.max("text_hash"), F.sum("size"), count("*"))
    )
    return [
        _HashSpan(*aggregates, free_bits)
        for free_bits, _, *aggregates in span_stats.collect()
    ]


def _document_size() -> Column:
    return (octet_length(text_or_empty()).cast("bigint") + 1).alias("size")


def _bigint_array(values: Sequence[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})").cast(
        "array<bigint>"
    )
