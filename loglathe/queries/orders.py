"""Order and stock queries: exactly-once order storage, stock deduction and flash sales."""

from pyspark.sql import DataFrame, SparkSession

from loglathe.jobs import flash_sale, orders
from loglathe.queries import sql
from loglathe.queries.setting import create_job_paths
from loglathe.schemas import read_table, table_path
from loglathe.streaming.delivery import fan_out
from loglathe.streaming.rehearsal import deliveries, expecting_crash, failing_sink


def exactly_once_order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order table after the job crashes between writing and committing a batch, then restarts."""
    paths = create_job_paths(spark, "orders")
    input_batches = deliveries(
        read_table(spark, data_dir, "order_requests"), paths.inbox
    )
    next(input_batches)
    with expecting_crash():
        write_then_fail_sinks = [orders.order_sink(spark, paths.output), failing_sink]
        fan_out(
            orders.stream_requests(spark, paths.inbox),
            write_then_fail_sinks,
            paths.progress,
        )
    next(input_batches)
    orders.store_orders(spark, paths.inbox, paths.output, paths.progress)
    return orders.order_table(spark, paths.output).read()


EXACTLY_ONCE_ORDER_TABLE_SQL = f"SELECT * REPLACE ({sql.to_utc('requested_at')} AS requested_at) FROM {sql.DISTINCT_REQUESTS}"


def order_stock_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's remaining stock after consuming the entire order stream."""
    paths = create_job_paths(spark, "stock")
    requests_path = table_path(data_dir, "order_requests")
    stock_path = table_path(data_dir, "stock_levels")
    orders.deduct_stock(spark, requests_path, stock_path, paths.output, paths.progress)
    return orders.stock_table(spark, paths.output).read()


ORDER_STOCK_CONSUMER_SQL = f"""
    SELECT s.sku_id, count(request_id) AS requests, coalesce(sum(quantity), 0)::BIGINT AS ordered,
           on_hand - ordered AS remaining
    FROM stock_levels s LEFT JOIN {sql.DISTINCT_REQUESTS} r ON r.sku_id = s.sku_id AND quantity > 0 GROUP BY s.sku_id, on_hand
"""


def flash_sale_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each request is admitted to its product's queue, which is capped at the stock on hand."""
    return flash_sale.admit_requests(
        read_table(spark, data_dir, "order_requests"),
        read_table(spark, data_dir, "stock_levels"),
    )


FLASH_SALE_ADMISSION_SQL = f"""
    SELECT request_id, sku_id, turn <= coalesce(on_hand, 0) AS admitted, CASE WHEN admitted THEN turn END AS place
    FROM (SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY requested_at, request_id) AS turn
          FROM {sql.DISTINCT_REQUESTS})
    LEFT JOIN stock_levels USING (sku_id)
"""


def flash_sale_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each product's stock in arrival order and return the outcome of each request."""
    requests_df = read_table(spark, data_dir, "order_requests")
    stock_df = read_table(spark, data_dir, "stock_levels")
    return flash_sale.allocate_stock(requests_df, stock_df)


FLASH_SALE_ALLOCATION_SQL = f"""
    WITH RECURSIVE queue AS MATERIALIZED (
        SELECT request_id, sku_id, quantity,
               row_number() OVER (PARTITION BY sku_id ORDER BY requested_at, request_id) AS turn
        FROM {sql.DISTINCT_REQUESTS} SEMI JOIN stock_levels USING (sku_id) WHERE quantity > 0
    ), served AS (
        SELECT sku_id, 0::BIGINT AS turn, NULL::BIGINT AS request_id, false AS filled,
               greatest(on_hand, 0)::BIGINT AS stock
        FROM stock_levels
        UNION ALL
        SELECT q.sku_id, q.turn, q.request_id, quantity <= stock, stock - if(quantity <= stock, quantity, 0)
        FROM served s JOIN queue q ON q.sku_id = s.sku_id AND q.turn = s.turn + 1
    )
    SELECT request_id, r.sku_id,
           CASE WHEN filled THEN 'filled' WHEN NOT filled THEN 'refused' ELSE 'invalid' END AS outcome,
           CASE WHEN filled THEN stock END AS stock_after
    FROM {sql.DISTINCT_REQUESTS} r LEFT JOIN served USING (request_id)
"""
