"""Session settings for running the jobs on a large cluster.

The jobs are aggregation- and join-heavy over feeds of arbitrary size, so they rely on
adaptive execution: it sizes shuffle partitions from the data actually produced,
splits skewed join partitions, and switches a join to broadcast only when a side
turned out small.  These values are applied only where the user has not set a value.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Start wide; adaptive execution merges partitions down to the advisory size.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended(spark: SparkSession) -> dict[str, str]:
    """Set each recommended value the user did not configure; return those set."""
    given = spark.sparkContext.getConf()
    applied = {}
    for key, value in RECOMMENDED.items():
        if not given.contains(key):
            spark.conf.set(key, value)
            applied[key] = value
    return applied
