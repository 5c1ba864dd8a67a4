"""Column-expression helpers shared by every job.

Everything here returns a :class:`pyspark.sql.Column`, so it stays inside
whole-stage code generation and never leaves the JVM.
"""

from shoplane.functions.core import (
    hash_fraction,
    hash_int,
    pct,
    rnd,
    strip_query,
    strip_ws,
    time_of_day_bucket,
    utc_date,
    utc_hour,
)

__all__ = [
    "hash_fraction",
    "hash_int",
    "pct",
    "rnd",
    "strip_query",
    "strip_ws",
    "time_of_day_bucket",
    "utc_date",
    "utc_hour",
]
