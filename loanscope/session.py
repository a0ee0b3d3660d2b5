"""Spark session helpers: recommended settings and the shared output folder."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins from
# runtime sizes (broadcasting small sides, splitting skewed partitions) and
# coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

OUTPUT_DIR_CONF = "loanscope.output.dir"


def build_session(master: str | None = None, app_name: str = "loanscope", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str | None:
    """Folder where jobs save their tables.

    ``loanscope.output.dir`` wins; otherwise a ``loanscope`` folder under the
    cluster's shared checkpoint directory.  ``None`` when neither is set, in
    which case jobs only return their DataFrames.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/") + "/loanscope"
    return None


def run_stamp() -> str:
    """A unique, sortable run id: day, time and a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%d_%H-%M-%S") + "-" + uuid.uuid4().hex[:8]


def materialize(df):
    """Compute ``df`` once for work that reads it several times.

    With a checkpoint directory (the cluster's shared folder) the rows are
    written there and the lineage is cut, so later plans stay small and a
    lost executor does not force recomputing upstream steps; otherwise the
    rows are cached.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.cache()
