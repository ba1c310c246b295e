import random

import pytest

from loglathe.jobs import flash_sale
from loglathe.operators.local import create_local_df
from loglathe.tables.versioned import VersionedTable
from tests.building import at, write_table
from tests.comparing import assert_rows_equal


def request(
    request_id: int,
    sku_id: int | None = 1,
    quantity: int | None = 1,
    channel: str | None = None,
) -> tuple:
    return request_id, None, sku_id, at(0), quantity, None, channel


@pytest.fixture
def stock(tmp_path) -> str:
    return write_table(
        tmp_path / "stock.parquet",
        "stock_levels",
        [(1, None, "toys", None, None, 10), (2,)],
    )


def process_orders_sequentially(
    requests: list[tuple], stock: dict[int, int]
) -> list[tuple]:
    remaining, outcomes = dict(stock), []
    for request_id, sku_id, _, quantity in sorted(
        requests, key=lambda row: (row[2], row[0])
    ):
        can_fill = quantity <= remaining[sku_id]
        remaining[sku_id] -= quantity if can_fill else 0
        outcomes.append(
            (
                request_id,
                sku_id,
                *(("filled", remaining[sku_id]) if can_fill else ("refused", None)),
            )
        )
    return outcomes


def test_hot_sku_allocation_matches_sequential_processing(spark):
    rng = random.Random(3)
    queues = {
        1: [rng.choice([1, 2, 3, 40, 700]) for _ in range(400)],
        # Each large request exceeds the remaining stock by one unit, the worst case for prefix-based allocation.
        2: [quantity for allocated in range(150) for quantity in (1, 3000 - allocated)]
        + [1400, 2, 1400, 30, 30],
        3: [5, 1800, *[3, 1100, 90] * 30],
        4: [1] * 100,
        5: [900, 900, 1],
    }
    stock = {1: 4000, 2: 3000, 3: 3500, 4: 2**31 - 1, 5: 1500}
    ids = iter(rng.sample(range(10_000), 10_000))
    requests = [
        (next(ids), sku, at(seq), units)
        for sku, queue in queues.items()
        for seq, units in enumerate(queue)
    ]
    result = flash_sale.allocate_stock(
        create_local_df(
            spark,
            requests * 2,
            "request_id long, sku_id long, requested_at timestamp, quantity int",
        ),
        create_local_df(spark, stock.items(), "sku_id long, on_hand int"),
        walk_limit=10,
    )
    assert_rows_equal(result, process_orders_sequentially(requests, stock))


def test_only_fillable_requests_after_a_rejection_are_processed_sequentially(
    spark, monkeypatch
):
    queues = {1: [2, 3, 4], 2: [4, 5, 3, 2, 1, 1], 3: [5, 5, 1]}
    stock = {1: 9, 2: 10, 3: 10}
    requests = [
        (sku * 10 + seq, sku, at(seq), units)
        for sku in queues
        for seq, units in enumerate(queues[sku])
    ]
    captured_dfs = []
    original_fn = flash_sale._serve_singly
    monkeypatch.setattr(
        flash_sale,
        "_serve_singly",
        lambda df: captured_dfs.append(df) or original_fn(df),
    )
    result = flash_sale.allocate_stock(
        create_local_df(
            spark,
            requests,
            "request_id long, sku_id long, requested_at timestamp, quantity int",
        ),
        create_local_df(spark, stock.items(), "sku_id long, on_hand int"),
    )
    assert_rows_equal(result, process_orders_sequentially(requests, stock))
    assert_rows_equal(captured_dfs[0].select("request_id"), [(24,), (25,)])
