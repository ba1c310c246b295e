"""First-come, first-served allocation of limited stock that tolerates skew from hot products."""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from loglathe.operators.joins import lookup
from loglathe.operators.keys import top_n_per_key
from loglathe.operators.ordered import with_window_measures, row_number, running_sum
from loglathe.plans.reuse import materialized, materialize_stats
from loglathe.schemas import read_with_table_schema
from loglathe.sinks.files import write_files

PRODUCT = ["sku_id"]
ARRIVAL = ["requested_at", "request_id"]
SMALL_STOCK = 1000


def settle_flash_sale(
    spark: SparkSession, source: str, stock: str, output: str
) -> None:
    """Compute queue admission and stock allocation for each order request.

    Writes the ``admissions`` and ``allocations`` tables under ``output``.
    """
    requests_df = read_with_table_schema(spark, source, "order_requests")
    stock_levels = read_with_table_schema(spark, stock, "stock_levels")
    write_files(admit_requests(requests_df, stock_levels), f"{output}/admissions")
    write_files(allocate_stock(requests_df, stock_levels), f"{output}/allocations")


def _with_stock(requests_df: DataFrame, stock_levels: DataFrame) -> DataFrame:
    """Add each product's ``stock``, floored at 0, or null if the product is not in ``stock_levels``."""
    return lookup(
        requests_df,
        stock_levels.select("sku_id", greatest("on_hand", lit(0)).alias("stock")),
        PRODUCT,
    )


def admit_requests(requests_df: DataFrame, stock_levels: DataFrame) -> DataFrame:
    """Rank each product's distinct requests by arrival and reject those whose rank exceeds its stock."""
    queue_df = requests_df.select(*PRODUCT, *ARRIVAL)
    with_stock_df = _with_stock(queue_df.distinct(), stock_levels)
    ranked_df = with_window_measures(
        with_stock_df, PRODUCT, ARRIVAL, sample_of=queue_df, place=row_number()
    )
    is_admitted = col("place") <= coalesce("stock", lit(0))
    return ranked_df.select(
        "request_id",
        "sku_id",
        is_admitted.alias("admitted"),
        when(is_admitted, col("place")).alias("place"),
    )


def allocate_stock(
    requests_df: DataFrame, stock_levels: DataFrame, walk_limit: int = 100_000
) -> DataFrame:
    """Fill each request in full if enough stock remains, otherwise refuse it. Later, smaller requests may still fit.

    This rule is sequential, so a product's requests are scanned in order, but only once there are
    at most ``walk_limit`` of them or stock is low enough to prune them. Until then, parallel
    passes resolve them in bulk, and each pass at least halves the product's stock.
    """
    with_stock_df = materialized(
        _with_stock(
            requests_df.select(*PRODUCT, *ARRIVAL, "quantity").distinct(), stock_levels
        )
    )
    is_valid = col("stock").isNotNull() & (col("quantity") > 0)
    pending_df = with_stock_df.filter(is_valid & (col("quantity") <= col("stock")))
    filled_dfs = []
    while True:
        request_counts_df = (
            pending_df.filter(col("stock") > SMALL_STOCK).groupBy(*PRODUCT).count()
        )
        hot_products_df = materialize_stats(
            request_counts_df.filter(col("count") > walk_limit)
        )
        if hot_products_df.isEmpty():
            break
        filled_dfs.append(
            _allocate_sequentially(
                lookup(pending_df, hot_products_df, PRODUCT, "left_anti")
            )
        )
        filled_df, pending_df = _allocate_by_halving(
            lookup(pending_df, hot_products_df, PRODUCT, "left_semi")
        )
        filled_dfs.append(filled_df)

    outcome = (
        when(col("stock_after").isNotNull(), "filled")
        .when(is_valid, "refused")
        .otherwise("invalid")
    )
    outcomes_df = with_stock_df.join(
        reduce(DataFrame.unionByName, filled_dfs, _allocate_sequentially(pending_df)),
        "request_id",
        "left",
    )
    return outcomes_df.select(
        "request_id", "sku_id", outcome.alias("outcome"), "stock_after"
    )


def _allocate_by_halving(pending_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolve each product's requests up to a cutoff, and return the filled and still pending requests.

    Assume that all requests for at most half the stock are filled and all larger ones are refused.
    A running sum finds the cutoff, the first request that violates this assumption: a small one that
    no longer fits, or a large one that does. Either case leaves less than half the stock.
    """
    quantity = col("quantity")
    stock = col("stock")
    remaining = col("left")
    is_small = quantity <= stock / 2
    assumed_quantity = when(is_small, quantity).otherwise(0)
    cumulative_df = with_window_measures(
        pending_df, PRODUCT, ARRIVAL, taken=running_sum(assumed_quantity)
    )
    with_remaining_df = materialized(
        cumulative_df.select(
            *pending_df.columns, (stock - col("taken") + assumed_quantity).alias("left")
        )
    )

    fits_in_stock = quantity <= remaining
    arrival = struct(*ARRIVAL)
    cutoff = struct(
        arrival.alias("at"),
        when(fits_in_stock, remaining - quantity).otherwise(remaining).alias("stock"),
    )
    cutoffs_df = materialize_stats(
        with_remaining_df.filter(fits_in_stock != is_small)
        .groupBy(*PRODUCT)
        .agg(F.min(cutoff).alias("turn"))
    )
    with_cutoff_df = lookup(with_remaining_df, cutoffs_df, PRODUCT)
    is_after_cutoff = (arrival > col("turn.at")).eqNullSafe(True)
    filled_df = with_cutoff_df.filter(~is_after_cutoff & fits_in_stock).select(
        "request_id", (remaining - quantity).alias("stock_after")
    )
    next_pending_df = (
        with_cutoff_df.filter(is_after_cutoff)
        .withColumn("stock", col("turn.stock"))
        .filter(quantity <= stock)
    )
    return filled_df, next_pending_df.select(*pending_df.columns)


def _allocate_sequentially(pending_df: DataFrame) -> DataFrame:
    """Allocate each product's stock in arrival order, and return the filled requests with their ``stock_after``.

    A running sum fills requests up to the first refusal. Only later ones that still fit are processed row by row.
    """
    is_low_stock = col("stock") <= SMALL_STOCK
    # For each quantity, at most the earliest stock // quantity requests can be filled, so prune the rest.
    earliest_df = top_n_per_key(
        pending_df.filter(is_low_stock), [*PRODUCT, "quantity"], ARRIVAL, SMALL_STOCK
    )
    candidates_df = earliest_df.filter(
        col("place") * col("quantity") <= col("stock")
    ).drop("place")
    product_window = Window.partitionBy(*PRODUCT)
    remaining = col("stock_after")
    cumulative_quantity = F.sum("quantity").over(
        product_window.orderBy(*ARRIVAL).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
    )
    queues_df = candidates_df.unionByName(pending_df.filter(~is_low_stock)).withColumn(
        "stock_after", col("stock") - cumulative_quantity
    )
    stock_at_refusal_df = queues_df.withColumn(
        "stock",
        coalesce(F.min(when(remaining >= 0, remaining)).over(product_window), "stock"),
    )
    contending = stock_at_refusal_df.filter(
        (remaining < 0) & (col("quantity") <= col("stock"))
    )
    return (
        queues_df.filter(remaining >= 0)
        .select("request_id", "stock_after")
        .unionByName(_serve_singly(contending))
    )


def _serve_singly(contending: DataFrame) -> DataFrame:
    def allocate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_sku_id, remaining = None, 0
        for batch in batches:
            allocations = {"request_id": [], "stock_after": []}
            for sku_id, request_id, quantity, stock in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                if sku_id != current_sku_id:
                    current_sku_id, remaining = sku_id, stock
                if quantity <= remaining:
                    remaining -= quantity
                    allocations["request_id"].append(request_id)
                    allocations["stock_after"].append(remaining)
            yield pa.record_batch(
                allocations, schema=pa.schema(dict.fromkeys(allocations, pa.int64()))
            )

    sorted_df = contending.repartition(*PRODUCT).sortWithinPartitions(
        *PRODUCT, *ARRIVAL
    )
    sorted_df = sorted_df.select("sku_id", "request_id", "quantity", "stock")
    return sorted_df.mapInArrow(allocate_partition, "request_id long, stock_after long")
