"""Session settings the jobs are written for.

The jobs assume UTC as session time zone (instants parsed from the export are
shown and bucketed in UTC), ANSI SQL (bad casts raise unless `try_` forms are
used), and adaptive query execution with skew-join splitting: a single
customer or order may hold a large share of all rows, and AQE splits such hot
partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split hot join partitions even when that costs one more exchange: a
    # single hot key is otherwise one straggler task.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "orderlens",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    `conf` entries override the defaults, e.g. `spark.checkpoint.dir`
    pointing at a shared folder on a cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Jobs that must cut lineage (stable surrogate numbering, iterative model
    fitting) write reliable checkpoints there.  The folder comes from
    `spark.checkpoint.dir`; it must be on storage every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured
