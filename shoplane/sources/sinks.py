"""Append-only Parquet logs and table snapshots.

Plain Parquet has no MERGE, so every log append is made idempotent by an
anti-join against the keys that the log already holds, wherever they stand:
an event resent days later falls in another partition, yet is the same event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoplane.functions import strip_query, utc_date
from shoplane.session import fresh_dir

# Rows that are worth a task of their own in every pass of a fit.
PARTITION_ROWS = 50_000

EVENT_LOG_COLUMNS = [
    "event_id",
    "batch_id",
    "seq",
    "brand_id",
    "session_id",
    "event_type",
    "event_time",
    "received_at",
    "event_date",
    "device_type",
    "page_url",
    "traffic_source",
    "cart_value",
    "cart_items",
    "scroll_depth",
    "time_on_page",
    "return_customer",
    "order_value",
    "product_category",
    "discount_code",
]


def write_table(df: DataFrame, path: str, partition_by: str | list[str] | None = None) -> None:
    """Write a new table snapshot (fails if ``path`` already exists)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back, so that later passes don't compute it again."""
    path = fresh_dir(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_full_partitions(df: DataFrame, rows: int = PARTITION_ROWS) -> DataFrame:
    """``df`` in no more partitions than its rows fill.

    Iterative fits run thousands of short jobs over the same rows; with a
    few rows in each task they would mostly wait for tasks to start.
    """
    return df.coalesce(max(1, -(-df.count() // rows)))


def _existing(df: DataFrame, path: str) -> DataFrame | None:
    try:
        return df.sparkSession.read.parquet(path)
    except AnalysisException:
        return None


def append_new(rows: DataFrame, path: str, keys: list[str], partition_by: str | None = None) -> None:
    """Append the rows whose keys the log at ``path`` does not hold yet."""
    existing = _existing(rows, path)
    if existing is not None:
        rows = rows.join(existing.select(*keys).distinct(), keys, "left_anti")
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def event_log_rows(accepted: DataFrame) -> DataFrame:
    """Accepted events in the log's layout: stripped URL, client and server time, UTC date."""
    return accepted.select(
        "event_id",
        "batch_id",
        "seq",
        "brand_id",
        "session_id",
        "event_type",
        F.col("timestamp").alias("event_time"),
        "received_at",
        utc_date(F.col("received_at")).alias("event_date"),
        "device_type",
        strip_query(F.col("page_url")).alias("page_url"),
        "traffic_source",
        "cart_value",
        "cart_items",
        "scroll_depth",
        "time_on_page",
        "return_customer",
        "order_value",
        "product_category",
        "discount_code",
    )


def append_event_log(accepted: DataFrame, path: str) -> DataFrame:
    """Append accepted events to the ``event_date``-partitioned log and return them; reruns add nothing."""
    rows = stored_once(event_log_rows(accepted), "accepted-events")
    append_new(rows, path, ["event_id"], partition_by="event_date")
    return rows
