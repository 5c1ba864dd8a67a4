"""Jobs over raw request bodies of the event endpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplane.operators import ingest
from shoplane.session import log_dir
from shoplane.sources import read_table
from shoplane.sources.sinks import append_new, stored_once


def ingest_event_batches(spark: SparkSession, root: str) -> DataFrame:
    """Parse, validate (whole request) and strip every request; accepted events go to the event log.

    Accepted events are appended to an event log and rejected requests to a
    quarantine table, both keyed so that a rerun appends nothing twice.  The
    accepted events of this table are returned; those of earlier tables only
    stay in the log.  A request that stands in several rows counts once.
    """
    requests = read_table(spark, root, "ingest_requests").dropDuplicates(["request_id"])
    parsed = stored_once(ingest.parse_requests(requests), "parsed-requests")
    accepted = ingest.accepted_request_events(parsed)
    out = log_dir(spark, "ingest", root)
    append_new(accepted, f"{out}/events", ["request_id", "position"])
    append_new(ingest.quarantined_requests(parsed), f"{out}/quarantine", ["request_id"])
    return accepted


def request_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected requests of the event endpoint with the first reason that rejects each."""
    return ingest.quarantined_requests(ingest.parse_requests(read_table(spark, root, "ingest_requests")))
