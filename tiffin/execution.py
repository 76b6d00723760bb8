"""Execution helpers: caching, materialization, concurrent actions and small literal DataFrames."""

import json
import threading
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from tiffin import folders
from tiffin.schemas import Fields, to_ddl

_COALESCE_CACHED_PLANS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_MAX_LITERALS = 1_000

_settings_lock = threading.RLock()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small jobs can use idle executors.

    Returns the results in input order. Exceptions are raised only after all actions have finished.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config for a short block, then restore its previous value."""
    with _settings_lock:
        previous_value = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, previous_value)


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone a session with config overrides that do not affect concurrent jobs."""
    session = spark.newSession()
    for key, value in (spark.conf.getAll | dict(overrides)).items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    return session


def with_settings(rows: DataFrame, overrides: Mapping[str, str]) -> DataFrame:
    """Rebind ``rows`` via :func:`clone_session`, for a long action that needs config overrides.

    Attach observations to the result, not to ``rows``: an observation only receives metrics from
    actions in its own session.
    """
    return create_empty_df(
        clone_session(rows.sparkSession, overrides), dict(rows.dtypes)
    ).union(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lost blocks are recomputed from lineage.

    Partitions are coalesced to fit the data. Otherwise a small batch would keep all the shuffle
    partitions of a large cluster, and produce as many tasks and files in every downstream step.
    """
    with session_setting(rows.sparkSession, _COALESCE_CACHED_PLANS, "true"):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def pinned(rows: DataFrame, scratch: str | None = None) -> DataFrame:
    """Materialize a DataFrame in a shared scratch folder (a new one by default) and read it back.

    This truncates the lineage, freezes nondeterministic values and survives executor loss.
    """
    spark = rows.sparkSession
    folder = f"{scratch or folders.create_scratch_folder(spark, 'pinned')}/rows"
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folders.unglobbed(folder))


def input_paths(scan_df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file, even empty ones, formatted as in ``_metadata``."""
    spark = scan_df.sparkSession
    # ``inputFiles`` would make one JVM call per path. Paths are URL-encoded, so a space is a safe
    # delimiter.
    string_utils = getattr(spark._jvm, "org.apache.hadoop.util.StringUtils")
    paths = filter(None, string_utils.join(" ", scan_df._jdf.inputFiles()).split(" "))
    return create_paths_df(spark, [path.replace(":///", ":/", 1) for path in paths])


def create_paths_df(
    spark: SparkSession, paths: Collection[str], column: str = "path"
) -> DataFrame:
    """Create a single-column DataFrame of paths. Only short lists are inlined in the plan."""
    fields = {column: "string"}
    if len(paths) > _MAX_LITERALS:
        return spark.createDataFrame([(path,) for path in paths], to_ddl(fields))
    rows = [{column: path} for path in paths]
    return (
        create_literal_df(spark, rows, fields)
        if rows
        else create_empty_df(spark, fields)
    )


def min_split_bytes(spark: SparkSession) -> int:
    """Return the size up to which Spark never splits a file across tasks."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    return min(sql_conf.filesMaxPartitionBytes(), sql_conf.filesOpenCostInBytes())


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], fields: Fields
) -> DataFrame:
    """Create a DataFrame from a few rows, such as statistics, without starting a Python worker."""
    parsed = from_json(lit(json.dumps(list(rows))), f"array<struct<{to_ddl(fields)}>>")
    return spark.range(0, 1, numPartitions=1).select(inline(parsed))


def create_empty_df(spark: SparkSession, fields: Fields) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from joins and unions."""
    return create_literal_df(spark, [], fields).limit(0)
