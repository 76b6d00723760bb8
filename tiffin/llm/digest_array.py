"""A sharded string set that executors query through memory-mapped files.

Each shard file stores sorted 64-bit xxhash digests and the corresponding strings in the same order.
A lookup is a vectorised binary search, followed by a string comparison to rule out hash collisions.
The files are built by Spark tasks, and workers on the same machine share the mapped pages.
"""

import os
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, struct, transform, xxhash64

from tiffin import folders
from tiffin.functions.planning import with_pushdown_barrier
from tiffin.shipping import ship_library

STRINGS_PER_FILE = 1_000_000
BYTES_PER_STRING = 17

_LOOKUP_RESULT_SCHEMA = "key string, flag boolean"


@dataclass(frozen=True)
class DigestArray:
    """String keys and their flags, hash-partitioned into ``shards`` files sent to all executors."""

    files: tuple[str, ...]
    shards: int
    digest: Callable[[Column], Column]

    @classmethod
    def build(
        cls,
        entries: DataFrame,
        shards: int,
        digest: Callable[[Column], Column] = xxhash64,
    ) -> "DigestArray":
        """Build the shards from rows with a unique ``key`` and a boolean ``flag``, both non-null."""
        spark = entries.sparkSession
        ship_library(spark)
        folder = f"{folders.create_scratch_folder(spark, 'digests')}/shards"
        (
            entries.select("key", "flag", digest(col("key")).alias("digest"))
            .withColumn("shard", pmod("digest", lit(shards)))
            .groupBy("shard")
            .applyInArrow(_Shard.pack, "content binary")
            # The text writer preserves raw bytes and works with any storage that Spark supports.
            .select(col("content").cast("string"))
            .write.option("maxRecordsPerFile", 1)
            .text(folder, compression="none")
        )
        files = tuple(folders.list_names(spark, folder, "part-*"))
        for name in files:
            spark.sparkContext.addFile(f"{folder}/{name}")
        return cls(files, shards, digest)

    def with_first_found(
        self, df: DataFrame, keys: Column, output_column: str
    ) -> DataFrame:
        """Add a struct with the ``key`` and ``flag`` of the first of ``keys`` found in the set.

        Both fields are null if no key is found.
        """
        files, shards = self.files, self.shards

        def probe(lookup_keys: pa.Array) -> pa.Array:
            strings, digests = lookup_keys.flatten().flatten()
            digests, flags = digests.to_numpy(), np.full(len(digests), -1, np.int8)
            shard_ids = digests % shards
            for shard in map(
                _Shard, filter(os.path.getsize, map(SparkFiles.get, files))
            ):
                key_indices = np.flatnonzero(shard_ids == shard.number)
                flags[key_indices] = shard.flags_of(
                    digests[key_indices], strings.take(key_indices)
                )

            hits = np.flatnonzero(flags >= 0)
            hit_row_indices = lookup_keys.value_parent_indices().to_numpy()[hits]
            matched_rows, first_positions = np.unique(
                hit_row_indices, return_index=True
            )
            first_hits = np.full(len(lookup_keys), -1)
            first_hits[matched_rows] = hits[first_positions]
            first_hits = pa.array(first_hits, mask=first_hits < 0)
            result_arrays = [
                strings.take(first_hits),
                pa.array(flags == 1).take(first_hits),
            ]
            return pa.StructArray.from_arrays(result_arrays, ["key", "flag"])

        def with_digest(key: Column) -> Column:
            return struct(key.alias("key"), self.digest(key).alias("digest"))

        # Spark cannot plan a UDF whose argument contains lambdas, so compute it as a column first.
        with_lookup_keys = df.withColumn(
            output_column, with_pushdown_barrier(transform(keys, with_digest))
        )
        return with_lookup_keys.withColumn(
            output_column, arrow_udf(probe, _LOOKUP_RESULT_SCHEMA)(output_column)
        )


class _Shard:
    """A memory-mapped shard file.

    Layout: shard number, entry count, digests, string offsets, flags, string data.
    """

    def __init__(self, path: str):
        mapped = np.memmap(path, mode="r")
        self.number, num_entries = mapped[:16].view("<i8")
        section_ends = np.cumsum(
            [16, 8 * num_entries, 8 * (num_entries + 1), num_entries]
        )
        _, digests, offsets, self._flags, strings = np.split(mapped, section_ends)
        self._digests = digests.view("<i8")
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(strings)]
        self._strings = pa.Array.from_buffers(pa.large_string(), num_entries, buffers)

    @staticmethod
    def pack(entries: pa.Table) -> pa.Table:
        entries = entries.sort_by("digest")
        strings = entries["key"].cast(pa.large_binary()).to_pylist()
        header = [entries["shard"][0].as_py(), len(entries)]
        int_sections = [
            header,
            entries["digest"].to_numpy(),
            np.cumsum([0, *map(len, strings)]),
        ]
        arrays = np.concatenate(int_sections, dtype="<i8"), entries["flag"].to_numpy()
        return pa.table({"content": [b"".join([*arrays, *strings])]})

    def flags_of(self, digests: np.ndarray, strings: pa.Array) -> np.ndarray:
        """Return each string's flag as 0 or 1, or -1 if the string is not in the shard."""
        flags = np.full(len(digests), -1, np.int8)
        positions = np.searchsorted(self._digests, digests)
        ends = np.searchsorted(self._digests, digests, side="right")
        # Strings with colliding digests are adjacent, so check them sequentially.
        while len(pending := np.flatnonzero((positions < ends) & (flags < 0))):
            is_match = pc.equal(
                self._strings.take(positions[pending]), strings.take(pending)
            )
            matched = pending[is_match.to_numpy(zero_copy_only=False)]
            flags[matched] = self._flags[positions[matched]]
            positions += 1
        return flags
