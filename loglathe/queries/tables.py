"""Table maintenance: inserts, updates, deletes, schema changes, constraints and partitioning."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    lower,
    nullif,
    trim,
)

from loglathe.functions.times import utc_date
from loglathe.jobs.table_upkeep import insert_rows
from loglathe.operators.local import create_local_df
from loglathe.plans.layout import cluster_for_write
from loglathe.plans.reuse import materialized
from loglathe.queries import sql
from loglathe.schemas import read_table
from loglathe.storage.workspace import new_scratch_path
from loglathe.tables.changes import (
    alter_table,
    delete_matching,
    delete_where,
    update_where,
)
from loglathe.tables.constraints import check, find_violations, foreign_key, not_null
from loglathe.tables.declared import (
    ChangeRefused,
    add_check_constraint,
    add_foreign_key,
)
from loglathe.tables.versioned import VersionedTable

log = logging.getLogger(__name__)


def copy_to_versioned_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> VersionedTable:
    """Copy a raw table into a new versioned table that can be modified."""
    table = VersionedTable(spark, new_scratch_path(spark, table_name))
    table.overwrite(read_table(spark, data_dir, table_name))
    return table


def table_create_insert_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a catalog table with three inserts, two of them from a staging table that is then dropped."""
    database = f"loglathe_{uuid4().hex}"
    staging = f"{database}.staged_requests"
    target = f"{database}.selected_requests"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION :folder",
        {"folder": new_scratch_path(spark, "database")},
    )
    read_table(spark, data_dir, "order_requests").writeTo(staging).using(
        "parquet"
    ).create()
    for statement in (
        f"CREATE TABLE {target} (request_id BIGINT, sku_id BIGINT, amount DECIMAL(12, 2), sales_channel STRING)"
        " USING parquet",
        f"INSERT INTO {target} SELECT request_id, sku_id, amount, sales_channel FROM {staging}"
        " WHERE sales_channel = 'app'",
        f"INSERT INTO {target} (request_id, amount) SELECT request_id, amount FROM {staging}"
        " WHERE sales_channel = 'web'",
        f"INSERT INTO {target} VALUES (-1, NULL, 0.00, 'manual')",
        f"DROP TABLE {staging}",
    ):
        spark.sql(statement)
    if spark.catalog.tableExists(staging):
        raise RuntimeError(f"{staging} still exists after it was dropped")
    return spark.table(target)


TABLE_CREATE_INSERT_DROP_SQL = """
    SELECT request_id, sku_id, amount, sales_channel FROM order_requests WHERE sales_channel = 'app'
    UNION ALL SELECT request_id, NULL, amount, NULL FROM order_requests WHERE sales_channel = 'web'
    UNION ALL SELECT -1, NULL, 0.00, 'manual'
"""


def table_update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move toys with more than 10 units in stock to clearance at a 10% discount and return all products."""
    table = copy_to_versioned_table(spark, data_dir, "stock_levels")
    assignments = {
        "category": lit("clearance"),
        "list_price": expr("round(list_price * 0.9, 2)"),
        "title": concat("category", lit(": "), "title"),
    }
    updated_count = update_where(
        table, (col("category") == "toys") & (col("on_hand") > 10), assignments
    )
    log.info("updated %d rows", updated_count)
    return table.read().drop("tags")


TABLE_UPDATE_WHERE_SQL = """
    SELECT sku_id, category || ': ' || title AS title, 'clearance' AS category,
           round(list_price * 0.9, 2)::DECIMAL(12, 2) AS list_price, on_hand
    FROM stock_levels WHERE category = 'toys' AND on_hand > 10
    UNION ALL
    SELECT sku_id, title, category, list_price, on_hand
    FROM stock_levels WHERE (category = 'toys' AND on_hand > 10) IS NOT TRUE
"""


def table_delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete test requests and those with a zero or negative quantity, and return the remaining rows."""
    table = copy_to_versioned_table(spark, data_dir, "order_requests")
    deleted_count = delete_where(
        table, (col("sales_channel") == "test") | (col("quantity") <= 0)
    )
    log.info("deleted %d rows", deleted_count)
    return table.read().select(
        "request_id", "sku_id", "quantity", "amount", "sales_channel"
    )


TABLE_DELETE_WHERE_SQL = """
    SELECT request_id, sku_id, quantity, amount, sales_channel
    FROM order_requests WHERE (sales_channel = 'test' OR quantity <= 0) IS NOT TRUE
"""


def table_alter_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products table after adding, renaming, dropping and widening columns."""
    table = copy_to_versioned_table(spark, data_dir, "stock_levels")
    alter_table(
        table,
        add={"supplier": "string"},
        rename={"title": "product_name"},
        drop=["tags"],
        retype={"on_hand": "bigint", "list_price": "decimal(14,4)"},
    )
    return table.read()


TABLE_ALTER_SCHEMA_SQL = """
    SELECT sku_id, title AS product_name, category, list_price::DECIMAL(14, 4) AS list_price,
           on_hand::BIGINT AS on_hand, NULL::VARCHAR AS supplier
    FROM stock_levels
"""


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the requests that violate a primary key, not-null, foreign key or check constraint."""
    return find_violations(
        read_table(spark, data_dir, "order_requests").select(
            "request_id", "sku_id", "quantity"
        ),
        primary_key=["request_id"],
        sku_not_null=not_null("sku_id"),
        quantity_not_null=not_null("quantity"),
        sku_reference=foreign_key(
            "sku_id", read_table(spark, data_dir, "stock_levels"), "sku_id"
        ),
        quantity_positive=check(col("quantity") > 0),
    )


CONSTRAINT_REPORT_SQL = """
    SELECT constraint_name, request_id, count(*) AS row_count FROM (
        SELECT 'primary_key' AS constraint_name, request_id FROM order_requests
        QUALIFY count(*) OVER (PARTITION BY request_id) > 1
        UNION ALL SELECT 'sku_not_null', request_id FROM order_requests WHERE sku_id IS NULL
        UNION ALL SELECT 'quantity_not_null', request_id FROM order_requests WHERE quantity IS NULL
        UNION ALL SELECT 'quantity_positive', request_id FROM order_requests WHERE quantity <= 0
        UNION ALL SELECT 'sku_reference', request_id FROM order_requests ANTI JOIN stock_levels USING (sku_id)
                  WHERE sku_id IS NOT NULL
    ) GROUP BY ALL
"""


def partitioned_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table partitioned by day and channel, overwrite the latest day, and return totals per partition."""
    channel = coalesce(nullif(lower(trim("sales_channel")), lit("")), lit("unknown"))
    partition_cols = {"order_day": utc_date("requested_at"), "channel": channel}
    requests = read_table(spark, data_dir, "order_requests").withColumns(partition_cols)
    table = VersionedTable(spark, new_scratch_path(spark, "daily-requests"))
    table.overwrite(
        cluster_for_write(requests, list(partition_cols)), list(partition_cols)
    )

    latest_day_df = requests.filter(
        col("order_day") == requests.agg(F.max("order_day")).scalar()
    )
    table.replace_partitions(cluster_for_write(latest_day_df, list(partition_cols)))
    return (
        table.read()
        .groupBy(*partition_cols)
        .agg(count("*").alias("row_count"), F.sum("amount").alias("revenue"))
    )


PARTITIONED_TABLE_WRITE_SQL = f"""
    SELECT {sql.to_utc("requested_at")}::DATE AS order_day,
           coalesce(nullif(lower(trim(sales_channel, ' ')), ''), 'unknown') AS channel,
           count(*) AS row_count, sum(amount)::DECIMAL(22, 2) AS revenue
    FROM order_requests GROUP BY ALL
"""


def constrained_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of six commands on related product and order tables that reject constraint violations."""
    products = copy_to_versioned_table(spark, data_dir, "stock_levels")
    requests = read_table(spark, data_dir, "order_requests")
    orders = VersionedTable(spark, new_scratch_path(spark, "orders"))
    orders.overwrite(requests.limit(0))
    add_check_constraint(
        orders, "sku_id IS NOT NULL AND quantity IS NOT NULL AND quantity > 0"
    )
    add_foreign_key(orders, "sku_id", products, "sku_id")
    insert_rows(
        orders,
        materialized(requests.distinct()),
        quarantine=new_scratch_path(spark, "refused-orders"),
    )

    def add_status_column() -> int:
        alter_table(orders, add={"status": "string"})
        return orders.read().count()

    channel = col("sales_channel")
    is_sold_out = col("on_hand") == 0
    commands = [
        add_status_column,
        lambda: update_where(orders, channel == "test", {"status": lit("void")}),
        lambda: update_where(
            orders, channel == "kiosk", {"quantity": col("quantity") - 1}
        ),
        lambda: delete_where(products, is_sold_out),
        lambda: delete_matching(
            orders, products.read().filter(is_sold_out), ["sku_id"]
        ),
        lambda: delete_where(products, is_sold_out),
    ]
    order_metrics = [
        count("*"),
        count_if(col("status") == "void"),
        coalesce(F.sum("quantity"), lit(0)),
    ]
    report_rows = []
    for command_no, command in enumerate(commands, start=1):
        try:
            outcome = True, command(), 0
        except ChangeRefused as exc:
            outcome = False, exc.matched_rows, exc.offending_rows
        report_rows.append(
            (
                command_no,
                *outcome,
                products.read().count(),
                *orders.read().agg(*order_metrics).first(),
            )
        )
    count_cols = (
        "matched_rows",
        "offending_rows",
        "product_rows",
        "order_rows",
        "void_rows",
        "units",
    )
    return create_local_df(
        spark,
        report_rows,
        "command_no int, applied boolean, "
        + ", ".join(f"{name} long" for name in count_cols),
    )


CONSTRAINED_TABLE_CHANGES_SQL = f"""
    WITH stored AS (
        SELECT quantity, (sales_channel = 'test') IS TRUE AS test, (sales_channel = 'kiosk') IS TRUE AS kiosk,
               (on_hand = 0) IS TRUE AS gone
        FROM {sql.DISTINCT_REQUESTS} JOIN stock_levels USING (sku_id) WHERE quantity > 0
    ), commands AS (
        SELECT unnest([1, 2, 3, 4, 5, 6]) AS command_no, products, sold_out, singles = 0 AS lowered,
               unnest([everything, tests, kiosks, sold_out, orphans, sold_out]) AS matched_rows,
               unnest([0, 0, singles, orphans, 0, 0]) AS offending_rows
        FROM (SELECT count(*) AS products, count(*) FILTER (on_hand = 0) AS sold_out FROM stock_levels),
             (SELECT count(*) AS everything, count(*) FILTER (test) AS tests, count(*) FILTER (kiosk) AS kiosks,
                     count(*) FILTER (kiosk AND quantity = 1) AS singles, count(*) FILTER (gone) AS orphans FROM stored)
    )
    SELECT command_no, offending_rows = 0 AS applied, matched_rows, offending_rows,
           products - if(command_no = 6 OR command_no >= 4 AND early, sold_out, 0) AS product_rows,
           count(quantity) AS order_rows, count(*) FILTER (test AND command_no >= 2) AS void_rows,
           coalesce(sum(quantity - (kiosk AND lowered AND command_no >= 3)::INTEGER), 0)::BIGINT AS units
    FROM (SELECT * REPLACE (if(command_no = 6 AND early, 0, matched_rows) AS matched_rows)
          FROM commands, (SELECT offending_rows = 0 AS early FROM commands WHERE command_no = 4))
    LEFT JOIN stored ON command_no < 5 OR NOT gone GROUP BY ALL
"""
