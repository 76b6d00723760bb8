"""Exact top-k maximum inner product search using dual cover trees.

Queries and candidates are indexed together. Both trees share a top level of cells, each defined by
a centroid and a covering radius, which Spark uses to partition the rows. The lower levels are built
and searched in tasks that each process one query block and one candidate block.

Each query first searches its own cell. The k-th best score there is a lower bound used to prune
cells that cannot reach it, and the query then probes only the remaining cells.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    col,
    count,
    desc,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tiffin.execution import create_empty_df, pinned
from tiffin.llm.cover_tree import (
    LEAF_ROWS,
    TOLERANCE,
    CoverTree,
    DualTreeSearch,
    euclidean_distances,
)
from tiffin.shipping import ship_library

BLOCK_ROWS = 8192

_RANKED_FIELDS = {"query_id": "bigint", "rank": "int", "vec_id": "bigint"}

# Cap the centroid matrix, which is sent to every task. Larger cells are split into more blocks.
_MAX_CELLS = 4096
_MAX_CENTROID_VALUES = 4_000_000
_MATMUL_BATCH_ROWS = 1024


@dataclass(frozen=True)
class _BlockSearch:
    """Task-level top-k search of one query block against one candidate block."""

    k: int
    width: int
    leaf_rows: int
    score: str

    def run(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        is_integral = self.score == "bigint"
        matches = (
            np.empty(0, int),
            np.empty(0, int),
            np.empty(0, int if is_integral else float),
        )
        if len(queries) and len(candidates):
            trees = map(self._tree_of, (queries, candidates))
            matches = DualTreeSearch(
                *trees, self.k, queries["floor"].to_numpy(), is_integral
            ).run()
        return pa.table(dict(zip(("query_id", "vec_id", "score"), matches)))

    def _tree_of(self, table: pa.Table) -> CoverTree:
        points = _to_padded_matrix(table["vector"].combine_chunks(), self.width)
        return CoverTree(table["vec_id"].to_numpy(), points, self.leaf_rows)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = BLOCK_ROWS,
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """Return the top ``k`` matches per query: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need an integer ``vec_id`` and an array ``vector``; other columns are ignored. A
    query never matches its own id and matches all other candidates if there are fewer than ``k``.
    Ties go to the smaller id. Scores are exact integers limited to 64 bits for integer vectors, and
    doubles otherwise.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Duplicate ids are resolved by keeping the greatest vector.
    ``block_rows`` and ``leaf_rows`` control task and leaf sizes and do not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    ship_library(spark)
    element_types = (
        df.schema["vector"].dataType.elementType for df in (queries, candidates)
    )
    score_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    candidate_count, width = candidates.agg(count("*"), F.max(size("vector"))).first()
    if not candidate_count:
        return create_empty_df(spark, _RANKED_FIELDS | {"score": score_type})

    centroids = _sample_centroids(
        candidates, math.ceil(candidate_count / block_rows), max(width, 1)
    )
    candidates = pinned(
        _assign_cells(
            _prune_duplicate_vectors(_deduplicate_by_id(candidates), k), centroids
        )
    )
    cell_stats = candidates.groupBy("cell").agg(count("*"), F.max("distance")).collect()
    search = partial(
        _search_cells,
        candidates=candidates,
        candidate_blocks={
            cell: math.ceil(row_count / block_rows) for cell, row_count, _ in cell_stats
        },
        block_rows=block_rows,
        in_task=_BlockSearch(k, centroids.shape[1], leaf_rows, score_type),
    )

    queries = pinned(_assign_cells(_deduplicate_by_id(queries), centroids))
    same_cell_matches = pinned(
        _rank_top_k(search(queries.withColumn("floor", lit(-math.inf))), k)
    )

    kth_matches = same_cell_matches.filter(col("rank") == k)
    lower_bounds = kth_matches.selectExpr(
        "query_id AS vec_id", "double(score) AS floor"
    )
    probe_cells = _cells_to_probe(
        centroids, {cell: radius for cell, _, radius in cell_stats}
    )
    probe_queries = pinned(
        queries.join(lower_bounds, "vec_id", "left")
        .fillna(-math.inf, "floor")
        .withColumn("cells", array_remove(probe_cells, col("cell")))
    )
    cross_cell_matches = search(probe_queries.withColumn("cell", explode("cells")))
    return _rank_top_k(
        same_cell_matches.drop("rank").unionByName(cross_cell_matches), k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<double>")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return vectors.filter(isnotnull("vec_id") & is_finite)


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy("vec_id").orderBy(desc("vector"))
    )
    return df.withColumn("place", row_number).filter("place = 1").drop("place")


def _prune_duplicate_vectors(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids per vector: duplicates tie, and one may be the query itself."""
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return (
        candidates.withColumn("place", row_number)
        .filter(col("place") <= k + 1)
        .drop("place")
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        matches.withColumn("rank", rank)
        .filter(col("rank") <= k)
        .select(*_RANKED_FIELDS, "score")
    )


def _sample_centroids(
    candidates: DataFrame, target_count: int, width: int
) -> np.ndarray:
    cell_count = max(1, min(target_count, _MAX_CELLS, _MAX_CENTROID_VALUES // width))
    sample = candidates.orderBy(xxhash64("vec_id")).limit(cell_count).toArrow()
    return np.unique(
        _to_padded_matrix(sample["vector"].combine_chunks(), width), axis=0
    )


def _assign_cells(df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the ``cell`` of the nearest centroid and the ``distance`` to that centroid."""

    def assign_batch(vectors: pa.Array) -> pa.Array:
        points = _to_padded_matrix(vectors, centroids.shape[1])
        half_sq_norms = (centroids**2).sum(axis=1) / 2
        similarities = (
            points[batch] @ centroids.T - half_sq_norms
            for batch in _batch_slices(len(points))
        )
        cells = np.concatenate(
            [values.argmax(axis=1) for values in similarities], dtype=np.int32
        )
        columns = [cells, euclidean_distances(points, centroids[cells])]
        return pa.StructArray.from_arrays(columns, ["cell", "distance"])

    assigned = df.withColumn(
        "place", arrow_udf(assign_batch, "cell int, distance double")("vector")
    )
    return assigned.select("vec_id", "vector", "place.*")


def _cells_to_probe(
    centroids: np.ndarray, radius_by_cell: Mapping[int, float]
) -> Column:
    """Return the cells whose score upper bound for ``vector`` is at least ``floor``."""
    cells = np.array(list(radius_by_cell), np.int32)
    radii = np.array(list(radius_by_cell.values()))
    centroids = centroids[cells]
    padded_radii = radii + TOLERANCE * (radii + np.linalg.norm(centroids, axis=1))

    def select_cells(vectors: pa.Array, lower_bounds: pa.Array) -> pa.Array:
        points = _to_padded_matrix(vectors, centroids.shape[1])
        min_scores = lower_bounds.to_numpy()[:, None]
        norms = np.linalg.norm(points, axis=1, keepdims=True)
        batch_masks = (
            points[batch] @ centroids.T + norms[batch] * padded_radii
            >= min_scores[batch]
            for batch in _batch_slices(len(points))
        )
        return pa.array(
            [cells[mask] for masks in batch_masks for mask in masks],
            pa.list_(pa.int32()),
        )

    return arrow_udf(select_cells, "array<int>")("vector", "floor")


def _search_cells(
    queries: DataFrame,
    candidates: DataFrame,
    candidate_blocks: Mapping[int, int],
    block_rows: int,
    in_task: _BlockSearch,
) -> DataFrame:
    """Search every pair of query block and candidate block within each cell."""
    query_counts = queries.groupBy("cell").count().collect()
    query_blocks = {
        cell: math.ceil(row_count / block_rows) for cell, row_count in query_counts
    }

    def assign_blocks(
        df: DataFrame, block_counts: Mapping[str, Mapping[int, int]], block_col: str
    ) -> DataFrame:
        (other_block_col,) = block_counts.keys() - {block_col}
        other_block_count = _lookup_by_cell(block_counts[other_block_col])
        return (
            df.filter(other_block_count > 0)
            .withColumn(
                block_col,
                pmod(F.hash("vec_id"), _lookup_by_cell(block_counts[block_col])),
            )
            .withColumn(
                other_block_col, explode(sequence(lit(0), other_block_count - 1))
            )
        )

    block_counts = {"query_block": query_blocks, "candidate_block": candidate_blocks}
    query_side = assign_blocks(
        queries.select("cell", "vec_id", "vector", "floor"), block_counts, "query_block"
    )
    candidate_side = assign_blocks(
        candidates.select("cell", "vec_id", "vector"), block_counts, "candidate_block"
    )
    cogrouped = query_side.groupBy("cell", *block_counts).cogroup(
        candidate_side.groupBy("cell", *block_counts)
    )
    output_schema = f"query_id bigint, vec_id bigint, score {in_task.score}"
    return cogrouped.applyInArrow(
        lambda left, right: in_task.run(left, right), output_schema
    )


def _lookup_by_cell(value_by_cell: Mapping[int, int]) -> Column:
    values_sql = ", ".join(
        str(value_by_cell.get(cell, 0))
        for cell in range(max(value_by_cell, default=0) + 1)
    )
    return expr(f"get(array({values_sql}), cell)")


def _to_padded_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Stack vectors, zero-padded or truncated to ``width``. Extra query dimensions would score 0."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    points = np.zeros((len(vectors), lengths.max(initial=width)))
    points[np.arange(points.shape[1]) < lengths[:, None]] = values
    return points[:, :width]


def _batch_slices(row_count: int) -> Iterator[slice]:
    return (
        slice(start, start + _MATMUL_BATCH_ROWS)
        for start in range(0, row_count, _MATMUL_BATCH_ROWS)
    )
