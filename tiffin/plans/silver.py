"""Silver layer: one cleaned, current row per order, review and restaurant."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from tiffin.execution import run_concurrently, create_empty_df, pinned
from tiffin.functions.text import clean_text, parse_liked
from tiffin.functions.times import date_key, parse_time, week_key
from tiffin.operators.outliers import (
    Fences,
    flag_outliers,
    is_flagged,
    fences_from_summaries,
)
from tiffin.operators.quantiles import fold_summaries, build_quantile_summary
from tiffin.operators.scaling import normalise
from tiffin.operators.sieves import Sieve, should_prefilter
from tiffin.operators.versions import latest, reusing_latest
from tiffin.plans.upserts import (
    distinct_days,
    cache_upsert_source,
    replace_all,
    revert,
    read_pruned_by_keys,
    upsert,
)
from tiffin.schemas import (
    ARRIVAL_ORDER,
    EXTRAS,
    FEEDS,
    LINEAGE,
    ORDER_FIELDS,
    ORDERS,
    OUTLIER_FLAGS,
    RESTAURANTS,
    REVIEWS,
    Feed,
)
from tiffin.sources.warehouse import UNDATED_WEEK, DayPartitions, Draft, Release

MEASURE_SUMMARIES = "order_measure_summaries"

# Fill values for nulls in categorical columns.
CATEGORY_DEFAULTS = {"weather": "Unknown", "traffic_level": "Unknown"}

# Order columns used by gold. A resent order marks no day as changed if all of these are equal.
GOLD_ORDER_COLUMNS = (*ORDER_FIELDS, "date_key", *OUTLIER_FLAGS.values())

_STALE_DAYS = "days_missing_from_gold"
_CLEANED_BY_BATCH = "orders_cleaned_by_batch"
_FENCES = "fences"


def standardize_orders(
    orders: DataFrame, fill_values: Mapping[str, str] = CATEGORY_DEFAULTS
) -> DataFrame:
    """Parse ``order_ts``, add ``order_date`` and ``date_key``, and fill missing categories."""
    return (
        orders.fillna(dict(fill_values))
        .withColumn("order_ts", parse_time(col("order_ts")))
        .withColumn("order_date", col("order_ts").cast("date"))
        .withColumn("date_key", date_key(col("order_date")))
    )


def current_orders(rows: DataFrame) -> DataFrame:
    """Return the latest row for each order, standardized."""
    return standardize_orders(_deduplicate_feed(rows, ORDERS))


def current_reviews(rows: DataFrame) -> DataFrame:
    """Return the latest row for each review, with cleaned text and ``liked`` as 1, 0 or null."""
    return _deduplicate_feed(rows, REVIEWS).withColumns(
        {
            "review_text_clean": clean_text(col("review_text")),
            "liked": parse_liked(col("liked")),
        }
    )


def current_restaurants(rows: DataFrame) -> DataFrame:
    """Return the latest row for each restaurant."""
    return _deduplicate_feed(rows, RESTAURANTS)


def read_silver_reviews(release: Release) -> DataFrame:
    """Read silver reviews, or return an empty DataFrame if none have been loaded."""
    if release.has(REVIEWS.silver):
        return release.table(REVIEWS.silver)
    return current_reviews(create_empty_df(release.spark, REVIEWS.fields | LINEAGE))


def read_reviews_pruned_by_keys(
    release: Release, lookup_keys: DataFrame, key: str
) -> DataFrame:
    """Read a subset of silver reviews that includes every match for ``lookup_keys`` on ``key``."""
    if release.has(REVIEWS.silver):
        return read_pruned_by_keys(release, REVIEWS.silver, lookup_keys, key)
    return read_silver_reviews(release)


def read_silver_restaurants(release: Release) -> DataFrame:
    """Read silver restaurants, or return an empty DataFrame if none have been loaded."""
    if release.has(RESTAURANTS.silver):
        return release.table(RESTAURANTS.silver)
    return current_restaurants(
        create_empty_df(release.spark, RESTAURANTS.fields | LINEAGE)
    )


def rebuild(draft: Draft, rows: Mapping[Feed, DataFrame]) -> None:
    """Rebuild the silver and rejected-row tables of the given feeds from ``rows``."""
    previous_days = draft.partitions(ORDERS.silver)
    for feed in rows:
        draft.forget(feed.silver, feed.rejected)
        _queue_for_gold(draft, feed, previous_days)
    if ORDERS in rows:
        draft.forget(MEASURE_SUMMARIES)
    load(draft, rows)


def load(
    draft: Draft,
    batches: Mapping[Feed, DataFrame],
    reclean_under: Mapping[str, Fences] | None = None,
) -> None:
    """Clean and upsert a batch of bronze rows per feed, and queue the changed days for gold.

    Orders are normalised within the batch and flagged using the outlier fences of all order rows
    loaded so far; other orders are unchanged. With ``reclean_under``, all bronze orders are
    reprocessed instead: normalised together and flagged using those fences. This full pass also
    runs without an orders batch if any orders were cleaned incrementally since the last one.
    """
    loaders = {
        ORDERS: _load_orders,
        REVIEWS: load_reviews,
        RESTAURANTS: _load_restaurants,
    }
    steps = {
        feed: partial(loaders[feed], draft, rows) for feed, rows in batches.items()
    }
    if reclean_under is not None and (
        ORDERS in batches or draft.notes.get(_CLEANED_BY_BATCH)
    ):
        steps[ORDERS] = partial(
            _reclean_orders, draft, batches.get(ORDERS), reclean_under
        )
    results = run_concurrently(
        draft.spark,
        *steps.values(),
        *(partial(set_aside, draft, feed, rows) for feed, rows in batches.items()),
    )
    for feed, days in zip(steps, results):
        _queue_for_gold(draft, feed, days)


def revert_orders(draft: Draft, withdrawn: DataFrame) -> None:
    """Revert withdrawn orders to their latest remaining bronze row, or delete them if none remains.

    The replacement rows are cleaned as an incremental batch.
    """
    withdrawn = pinned(withdrawn.select("order_id", "date_key", UNDATED_WEEK))
    if not withdrawn.isEmpty():
        rows = draft.table(ORDERS.bronze)
        if should_prefilter(draft.most_rows(ORDERS.bronze)):
            rows, _ = Sieve.of(withdrawn.select("order_id"), withdrawn.count()).split(
                rows
            )
        rows = pinned(rows.join(withdrawn, "order_id", "left_semi"))
        with _prepare_orders_for_write(rows) as current, cache_upsert_source(
            draft, ORDERS, current
        ) as orders:
            replacements = flag_outliers(normalise(orders), current_fences(draft))
            _queue_for_gold(
                draft, ORDERS, revert(draft, ORDERS, withdrawn, replacements)
            )
        draft.notes[_CLEANED_BY_BATCH] = True


def repair_flags(draft: Draft) -> None:
    """Recompute outlier flags with the current fences, rewriting only days where a flag changes.

    Flags can go stale because they are set at write time, while the fences drift with every batch.
    """
    fences = current_fences(draft)
    stored = draft.table(ORDERS.silver)
    flags = struct(*OUTLIER_FLAGS.values())
    reflagged = flag_outliers(stored.withColumn("_stored_flags", flags), fences)
    days = distinct_days(reflagged.filter(flags != col("_stored_flags")))
    if days:
        repaired = flag_outliers(draft.table(ORDERS.silver, days), fences)
        draft.overwrite_days(ORDERS.silver, repaired, ORDERS.partition_by, days)
        _queue_for_gold(draft, ORDERS, days)


def pop_changed_days(draft: Draft) -> dict[Feed, DayPartitions]:
    """Return and clear the order days changed by each feed loaded since the last gold refresh."""
    queued = draft.notes.pop(_STALE_DAYS, {})
    return {feed: set(queued[feed.name]) for feed in FEEDS if feed.name in queued}


def current_fences(release: Release) -> dict[str, Fences]:
    """Return the outlier fences over all order rows loaded so far, including duplicates."""
    quartiles = release.notes.get(_FENCES, {})
    return {measure: Fences(*quartiles.get(measure, ())) for measure in OUTLIER_FLAGS}


def set_aside(draft: Draft, feed: Feed, rows: DataFrame) -> None:
    """Append rows with a null key to the feed's rejected-row table, with a ``reason`` column."""
    rejected = rows.filter(col(feed.key).isNull()).withColumn("reason", lit("null_key"))
    draft.append(feed.rejected, rejected.hint("rebalance"))


def load_reviews(draft: Draft, rows: DataFrame) -> DayPartitions:
    """Upsert reviews and return the days of existing orders with an added, changed or removed review.

    Orders added or moved in the same draft need no lookup: their own upsert reports their days.
    """
    row_count = rows.count()
    with cache_upsert_source(draft, REVIEWS, current_reviews(rows)) as reviews:
        days, _ = run_concurrently(
            draft.spark,
            partial(_days_with_review_changes, draft.previous, reviews, row_count),
            partial(
                upsert,
                draft,
                REVIEWS,
                _with_landed_week(reviews),
                most_offers=row_count,
            ),
        )
    return days


def _load_restaurants(draft: Draft, rows: DataFrame) -> DayPartitions:
    """Upsert restaurants. No days change, because the fact table joins them at read time."""
    with cache_upsert_source(
        draft, RESTAURANTS, current_restaurants(rows)
    ) as restaurants:
        upsert(
            draft, RESTAURANTS, _with_landed_week(restaurants), most_offers=rows.count()
        )
    return set()


def _with_landed_week(offers: DataFrame) -> DataFrame:
    """Add ``landed_week`` to partition reviews and restaurants, which have no date of their own."""
    return offers.withColumn("landed_week", week_key(col("landed_at")))


@contextmanager
def _prepare_orders_for_write(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield deduplicated, standardized orders with their partition columns.

    Undated orders are partitioned by landing week so that one correction does not rewrite them all.
    """
    week = when(isnull("date_key"), week_key(col("landed_at")))
    with reusing_latest(_select_feed_columns(rows, ORDERS), ORDERS.key) as current:
        yield standardize_orders(current).withColumn(UNDATED_WEEK, week)


def _days_with_review_changes(
    before: Release, offers: DataFrame, most_offers: int
) -> DayPartitions:
    """Return the order days affected by new reviews or by updates to ``order_id`` or ``liked``.

    A large orders table is prefiltered so that only potentially affected orders are shuffled.
    """
    if not before.has(ORDERS.silver):
        return set()
    stored = read_reviews_pruned_by_keys(before, offers, "review_id")
    joined = offers.alias("new").join(stored.alias("old"), "review_id", "left")

    def build_struct(side: str, *columns: str) -> Column:
        return struct(*(f"{side}.{column}" for column in columns))

    is_newer = build_struct("new", *ARRIVAL_ORDER) > build_struct("old", *ARRIVAL_ORDER)
    has_changed = build_struct("new", "order_id", "liked") != build_struct(
        "old", "order_id", "liked"
    )
    order_id = explode(array("new.order_id", "old.order_id")).alias("order_id")
    affected_ids = joined.filter(is_newer & has_changed).select(order_id).distinct()
    orders = read_pruned_by_keys(before, ORDERS.silver, affected_ids, "order_id")
    if should_prefilter(before.most_rows(ORDERS.silver)) and should_prefilter(
        orders.count()
    ):
        orders, _ = Sieve.of(affected_ids, most_offers).split(orders)
    return distinct_days(orders.join(affected_ids, "order_id", "left_semi"))


def _load_orders(draft: Draft, rows: DataFrame) -> DayPartitions:
    draft.notes[_CLEANED_BY_BATCH] = draft.has(ORDERS.silver)
    with _prepare_orders_for_write(rows) as current, cache_upsert_source(
        draft, ORDERS, current
    ) as orders:
        steps = (
            partial(normalise, orders),
            partial(_update_fences, draft, rows),
            rows.count,
        )
        scaled, fences, row_count = run_concurrently(draft.spark, *steps)
        flagged = flag_outliers(scaled, fences)
        metrics = _order_metrics(draft)
        return upsert(
            draft,
            ORDERS,
            flagged,
            watched=GOLD_ORDER_COLUMNS,
            metrics=metrics,
            most_offers=row_count,
        )


def _reclean_orders(
    draft: Draft, new: DataFrame | None, fences: Mapping[str, Fences]
) -> DayPartitions:
    draft.notes[_CLEANED_BY_BATCH] = False
    if new is not None:
        _update_fences(draft, new)
    with _prepare_orders_for_write(draft.table(ORDERS.bronze)) as orders:
        flagged = flag_outliers(normalise(orders), fences)
        return replace_all(draft, ORDERS, flagged, _order_metrics(draft))


def _update_fences(draft: Draft, rows: DataFrame) -> dict[str, Fences]:
    """Update the outlier fences incrementally with a batch, without rereading earlier rows."""
    draft.gather(MEASURE_SUMMARIES, fold_summaries)
    draft.append(MEASURE_SUMMARIES, build_quantile_summary(rows, OUTLIER_FLAGS))
    draft.notes[_FENCES] = fences_from_summaries(draft.table(MEASURE_SUMMARIES))
    return current_fences(draft)


def _queue_for_gold(draft: Draft, feed: Feed, days: DayPartitions) -> None:
    queued = draft.notes.setdefault(_STALE_DAYS, {})
    queued[feed.name] = list(days.union(queued.get(feed.name, ())))


def _order_metrics(draft: Draft) -> Iterable[Column]:
    """Build count metrics for the orders written by this run."""
    conditions = {
        "inserted": col("upsert_action") == "inserted",
        "updated": col("upsert_action") == "updated",
        "flagged": is_flagged(),
        "undated": col("order_ts").isNull(),
    }
    is_current_run = col("run_no") == draft.run_no
    return [
        count_if(is_current_run & condition).alias(name)
        for name, condition in conditions.items()
    ]


def _deduplicate_feed(rows: DataFrame, feed: Feed) -> DataFrame:
    return latest(_select_feed_columns(rows, feed), feed.key)


def _select_feed_columns(rows: DataFrame, feed: Feed) -> DataFrame:
    return rows.select(*feed.fields, *LINEAGE, *EXTRAS.keys() & rows.columns)
