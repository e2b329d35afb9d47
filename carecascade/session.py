"""Spark session settings suited to register-scale jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: ANSI semantics, UTC dates, adaptive execution
# with skew splitting (one placeholder patient can own a large share of rows).
# Forcing the skew split lets a patient-keyed join that feeds a per-patient
# aggregate split a hot patient too: the aggregate then gets its own shuffle,
# with partial aggregation before it, instead of one task for that patient.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "carecascade",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession, explicit: str | None = None) -> str:
    """Shared folder for job outputs: explicit, ``carecascade.output.dir`` or the warehouse."""
    if explicit:
        return explicit.rstrip("/")
    configured = spark.conf.get("carecascade.output.dir", None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/carecascade"


def cut_lineage(df: DataFrame, fallback: str) -> DataFrame:
    """``df`` computed once and stored as a reliable checkpoint.

    The checkpoint lands in the session's ``spark.checkpoint.dir`` (a folder
    every executor can reach, so a lost executor does not lose the rows);
    only when the session names none is ``fallback``, a shared output folder,
    used instead.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(df.sparkSession.conf.get("spark.checkpoint.dir", None) or fallback)
    return df.checkpoint(eager=True)
