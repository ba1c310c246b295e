"""Aggregations, rankings and ordered lists by key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    desc,
    size,
    try_divide,
    unix_micros,
    zeroifnull,
)

from loglathe.functions.times import utc_date
from loglathe.operators.expansion import repeat_rows
from loglathe.operators.keys import top_n_per_key
from loglathe.operators.ordered import (
    collect_ordered,
    with_window_measures,
    previous_value,
    row_number,
    running_sum,
    total,
)
from loglathe.plans.reuse import materialized
from loglathe.queries import sql
from loglathe.schemas import read_table

ARRIVAL_ORDER = ["requested_at", "request_id"]


def global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all order requests, including duplicates, into one row of summary statistics."""
    return read_table(spark, data_dir, "order_requests").agg(
        count("*").alias("row_count"),
        count("amount").alias("priced_rows"),
        F.sum("quantity").alias("units"),
        F.sum("amount").alias("revenue"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        try_divide(F.sum("amount").cast("double"), count("amount")).alias(
            "mean_amount"
        ),
    )


GLOBAL_TOTALS_SQL = """
    SELECT count(*) AS row_count, count(amount) AS priced_rows, sum(quantity)::BIGINT AS units,
           sum(amount)::DECIMAL(22, 2) AS revenue, min(amount) AS min_amount, max(amount) AS max_amount,
           sum(amount)::DOUBLE / count(amount) AS mean_amount
    FROM order_requests
"""


def keyed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests per user. Guests (null ``user_id``) form one group, and null sums default to zero."""
    return (
        read_table(spark, data_dir, "order_requests")
        .groupBy("user_id")
        .agg(
            count("*").alias("row_count"),
            zeroifnull(F.sum("quantity")).alias("units"),
            zeroifnull(F.sum("amount")).alias("revenue"),
            F.max("amount").alias("max_amount"),
            F.max("requested_at").alias("last_at"),
        )
    )


KEYED_TOTALS_SQL = f"""
    SELECT user_id, count(*) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue, max(amount) AS max_amount,
           {sql.to_utc("max(requested_at)")} AS last_at
    FROM order_requests GROUP BY user_id
"""


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of user, product and sales channel."""
    return (
        read_table(spark, data_dir, "order_requests")
        .select("user_id", "sku_id", "sales_channel")
        .distinct()
    )


DISTINCT_ROWS_SQL = "SELECT DISTINCT user_id, sku_id, sales_channel FROM order_requests"


def top_three_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three requests by amount for each product."""
    requests = read_table(spark, data_dir, "order_requests").select(
        "sku_id", "request_id", "amount"
    )
    priced_requests = requests.filter(
        col("sku_id").isNotNull() & col("amount").isNotNull()
    ).distinct()
    top_requests = top_n_per_key(
        priced_requests, ["sku_id"], [desc("amount"), "request_id"], 3
    )
    return top_requests.select("sku_id", "place", "request_id", "amount")


TOP_THREE_PER_KEY_SQL = f"""
    SELECT sku_id, (row_number() OVER (PARTITION BY sku_id ORDER BY amount DESC, request_id))::INTEGER AS place,
           request_id, amount
    FROM {sql.DISTINCT_REQUESTS} WHERE sku_id IS NOT NULL AND amount IS NOT NULL
    QUALIFY place <= 3
"""


def values_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the SKUs requested per user and day in arrival order, with '-' for a null SKU."""
    requests = read_table(spark, data_dir, "order_requests").filter(
        col("user_id").isNotNull()
    )
    requests = requests.select(
        "user_id", utc_date("requested_at").alias("order_day"), *ARRIVAL_ORDER, "sku_id"
    )
    return collect_ordered(
        requests.distinct(),
        ["user_id", "order_day"],
        ARRIVAL_ORDER,
        "sku_id",
        sample_of=requests,
    ).select(
        "user_id",
        "order_day",
        size("values").cast("long").alias("request_count"),
        array_join(col("values").cast("array<string>"), ",", "-").alias("sku_list"),
    )


VALUES_BY_KEY_SQL = f"""
    SELECT user_id, {sql.to_utc("requested_at")}::DATE AS order_day, count(*) AS request_count,
           string_agg(coalesce(sku_id::VARCHAR, '-'), ',' ORDER BY requested_at, request_id) AS sku_list
    FROM {sql.DISTINCT_REQUESTS} WHERE user_id IS NOT NULL GROUP BY ALL
"""


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's row number, running and total units, and time since the previous request, per product."""
    requests = read_table(spark, data_dir, "order_requests").filter(
        col("sku_id").isNotNull()
    )
    requests = requests.select("sku_id", *ARRIVAL_ORDER, "quantity")
    windowed_df = with_window_measures(
        materialized(requests.distinct()),
        ["sku_id"],
        ARRIVAL_ORDER,
        place=row_number(),
        running_units=running_sum("quantity"),
        total_units=total("quantity"),
        previous_at=previous_value("requested_at"),
    )
    gap_us = unix_micros("requested_at") - unix_micros("previous_at")
    return windowed_df.select(
        "request_id",
        "sku_id",
        "place",
        "running_units",
        "total_units",
        gap_us.alias("gap_us"),
    )


RUNNING_TOTALS_SQL = f"""
    SELECT request_id, sku_id, row_number() OVER arrival AS place,
           (sum(coalesce(quantity, 0)) OVER arrival)::BIGINT AS running_units,
           (sum(coalesce(quantity, 0)) OVER (PARTITION BY sku_id))::BIGINT AS total_units,
           epoch_us(requested_at) - lag(epoch_us(requested_at)) OVER arrival AS gap_us
    FROM {sql.DISTINCT_REQUESTS} WHERE sku_id IS NOT NULL
    WINDOW arrival AS (PARTITION BY sku_id ORDER BY requested_at, request_id)
"""


def order_unit_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each request into one labelled row per unit of quantity."""
    requests = (
        read_table(spark, data_dir, "order_requests")
        .select("request_id", "sku_id", "quantity")
        .distinct()
    )
    units = repeat_rows(requests, "quantity", "unit_no")
    return units.select(
        "request_id",
        "unit_no",
        "sku_id",
        concat_ws("-", "request_id", "unit_no").alias("label"),
    )


ORDER_UNIT_EXPANSION_SQL = f"""
    SELECT request_id, unit_no::INTEGER AS unit_no, sku_id, request_id || '-' || unit_no AS label
    FROM (SELECT request_id, sku_id, unnest(generate_series(1, quantity)) AS unit_no FROM {sql.DISTINCT_REQUESTS})
"""
