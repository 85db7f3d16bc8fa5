"""Session helpers: time zone, tuning defaults and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on.  Adaptive execution re-plans joins and coalesces
# shuffle partitions at runtime, and splits skewed join partitions (a single
# long-running article or prolific user can hold a large share of all rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Period arithmetic in this package works on epoch seconds and does not
    depend on the zone, but timestamps are shown and collected in the session
    zone, and every period is defined in UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


_FALLBACK_DIR: str | None = None


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a fresh folder is created once per process;
    on a cluster the setting is required, since a machine-local folder would
    not survive the loss of an executor.
    """
    global _FALLBACK_DIR
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    if _FALLBACK_DIR is None:
        _FALLBACK_DIR = tempfile.mkdtemp(prefix="threadpulse-")
        spark.sparkContext.setCheckpointDir(_FALLBACK_DIR)
    return _FALLBACK_DIR


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root, for one run."""
    root = checkpoint_root(spark)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new table under the checkpoint root and reads it back, so
    that later steps don't compute it again."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
