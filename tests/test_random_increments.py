"""Check that gold matches a full rebuild after random out-of-order batches and deferred stages."""

import random
from datetime import datetime, timedelta

import pytest

from tests.support import assert_same_rows, order, rows_of, run_sql, write_tables
from tiffin.plans import bronze, gold, loads
from tiffin.queries import layers
from tiffin.schemas import FEEDS, LINEAGE, ORDERS, RESTAURANTS, REVIEWS, Feed, to_ddl

STATEMENTS = {
    gold.FACT_ORDERS: layers.GOLD_FACT_ORDERS_WITHOUT_FLAGS_SQL,
    gold.DAILY_SUMMARY: layers.GOLD_DAILY_SUMMARY_SQL,
    gold.DIM_DATE: layers.GOLD_DIM_DATE_SQL,
    gold.DIM_RESTAURANT: layers.GOLD_DIM_RESTAURANT_SQL,
}


def random_row(rng: random.Random, feed: Feed) -> dict:
    """Generate a row, using few ids to force duplicate keys and many dates to keep batches sparse."""

    def random_timestamp() -> datetime:
        return datetime(2024, 1, 1) + timedelta(weeks=rng.randrange(20))

    order_id, review_id, restaurant_id = (
        rng.randrange(id_count) for id_count in (16, 12, 10)
    )
    placed_at = rng.choice([None, *[str(random_timestamp())] * 7])
    fields = {
        ORDERS: order(order_id, restaurant_id=restaurant_id, order_ts=placed_at),
        REVIEWS: {
            "review_id": review_id,
            "order_id": order_id,
            "liked": rng.choice("01?"),
        },
        RESTAURANTS: {
            "restaurant_id": restaurant_id,
            "cuisine": rng.choice([*"abcd", None]),
        },
    }
    return fields[feed] | {
        "source_file": "f",
        "line_no": rng.getrandbits(60),
        "landed_at": random_timestamp(),
    }


@pytest.mark.parametrize("seed", [1])
def test_incremental_gold_matches_full_rebuild(spark, warehouse, tmp_path, seed):
    rng = random.Random(seed)
    landed_rows = {feed: [] for feed in FEEDS}
    batches = [dict.fromkeys(FEEDS, 20)]
    batches += [
        dict.fromkeys(rng.sample(FEEDS, rng.randint(1, 2)), 4) for _ in range(5)
    ]
    for sizes in batches:
        with warehouse.next_release(new_run=True) as draft:
            for feed, size in sizes.items():
                rows = [random_row(rng, feed) for _ in range(size)]
                landed_rows[feed] += rows
                bronze.append(
                    draft,
                    feed,
                    spark.createDataFrame(rows, to_ddl(feed.fields | LINEAGE)),
                )
        for stage in loads.update_silver, loads.update_gold:
            if rng.random() < 0.75:
                stage(warehouse)
    loads.process_pending(warehouse)

    tables = write_tables(
        tmp_path, {f"landing_{feed.name}": landed_rows[feed] for feed in FEEDS}
    )
    for name, statement in STATEMENTS.items():
        expected = run_sql(tables, statement)
        assert_same_rows(rows_of(warehouse.table(name).select(*expected[0])), expected)
