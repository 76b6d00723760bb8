"""Many-to-one joins that handle skewed join keys on the many side."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from tiffin.operators.sieves import Sieve

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
ROWS_PER_SALT = 50_000

# Cap the size of the broadcast hot-key table. Any key ranked below this limit accounts for less
# than 1/100,000 of the rows and is joined without salting.
_MAX_SALTED_KEYS = 100_000
_MAX_SALTS_PER_KEY = 50_000
_BYTES_PER_ROW = 32
_BYTES_PER_VALUE = 8


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per join key, broadcast only if ``is_small`` is true."""

    rows: DataFrame
    key: str
    is_small: bool = False
    most_rows: int | None = None

    @classmethod
    def measured(
        cls, df: DataFrame, key: str, row_count: int | None = None
    ) -> "Lookup":
        """Create a reusable lookup, checking once whether it is small enough to broadcast."""
        return cls(df, key, fits_broadcast(df, row_count), row_count)

    def join(
        self, df: DataFrame, how: str = "left", spread_by: Collection[str] = ()
    ) -> DataFrame:
        """Join ``df`` to this lookup. A small lookup is broadcast to avoid shuffling ``df``.

        If ``df`` may contain duplicate join keys, ``spread_by`` must name columns that distinguish
        those rows, so that salting can spread them across partitions.
        """
        if self.is_small:
            return df.join(broadcast(self.rows), self.key, how)
        if spread_by:
            return salted_join(df, self.rows, self.key, spread_by, how)
        return df.join(self.rows, self.key, how)

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join ``df``, whose keys are unique and mostly unmatched, to this lookup.

        If the lookup is too large to broadcast and its row count bound ``most_rows`` is known, only
        the rows that may have a match are shuffled.
        """
        if self.is_small or self.most_rows is None:
            return self.join(df)
        candidate_df, unmatched_df = Sieve.of(
            self.rows.select(self.key), self.most_rows
        ).split(df)
        return self.join(candidate_df).unionByName(
            unmatched_df, allowMissingColumns=True
        )


def fits_broadcast(
    df: DataFrame,
    row_count: int | None = None,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> bool:
    """Return whether the estimated in-memory size of ``df`` is within ``limit_bytes``.

    Compressed file sizes are not used because they can be far lower. Columns must be scalars or
    numeric arrays. Fixed-width rows are not scanned if ``row_count``, exact or an upper bound, is
    given. Always returns False if the session has disabled broadcast joins.
    """
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    fixed_bytes = _BYTES_PER_ROW + _BYTES_PER_VALUE * len(df.columns)
    text_cols = [
        name for name, data_type in df.dtypes if data_type in ("string", "binary")
    ]
    array_cols = [
        name for name, data_type in df.dtypes if data_type.startswith("array")
    ]
    size_exprs = [F.sum(octet_length(name)) for name in text_cols]
    size_exprs += [F.sum(array_size(name)) * _BYTES_PER_VALUE for name in array_cols]
    variable_bytes = []
    if size_exprs or row_count is None:
        row_count, *variable_bytes = df.agg(count("*"), *size_exprs).first()
    return row_count * fixed_bytes + sum(filter(None, variable_bytes)) <= limit_bytes


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Collection[str],
    how: str = "left",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Shuffle join, salting each hot key (including null) into buckets of ``rows_per_salt`` rows.

    Only the hot keys' rows in ``lookup_df`` are replicated, once per salt. In a right join, a
    replica can be unmatched even though its key has matches; the caller must drop those rows.
    """
    salt_count = least(ceil(count("*") / rows_per_salt), lit(_MAX_SALTS_PER_KEY))
    hot_keys = (
        df.groupBy(col(key).alias("_busy_key"))
        .agg(salt_count.alias("_salts"))
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"), "_busy_key")
        .limit(_MAX_SALTED_KEYS)
    )

    def with_salt_count(side: DataFrame) -> DataFrame:
        joined = side.join(
            broadcast(hot_keys), col(key).eqNullSafe(col("_busy_key")), "left"
        )
        return joined.select(*side.columns, coalesce("_salts", lit(1)).alias("_salts"))

    row_salt = pmod(xxhash64(*spread_by), col("_salts"))
    exploded_salts = explode(sequence(lit(0), col("_salts") - 1))
    salted_df = with_salt_count(df).select(*df.columns, row_salt.alias("_salt"))
    replicated_df = with_salt_count(lookup_df).select(
        *lookup_df.columns, exploded_salts.alias("_salt")
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")
