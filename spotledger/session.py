"""SparkSession setup, with defaults tuned for these jobs.

These settings only affect performance; the jobs produce the same results on any session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM won't JIT-compile larger methods; whole-stage codegen on nested feeds easily exceeds this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Loading the ICU tables for the first upper() or lower() stalls each executor for seconds.
    "spark.sql.icu.caseMappings.enabled": "false",
}

CLUSTER_SQL_DEFAULTS = {
    # Streaming queries keep one state row per entity, which is too much for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind ``df`` to a cloned session with ``settings``, leaving the caller's session unchanged.

    DataFrames derived from the result use these settings, unless they are the right-hand side of a
    join or union with a DataFrame from another session.
    """
    spark = df.sparkSession
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for name, value in settings.items():
        cloned_session.conf.set(name, value)
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(cloned_session._jsparkSession, df._jdf.logicalPlan()),
        cloned_session,
    )


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. ``settings`` and ``spark-submit`` options override the defaults."""
    settings = dict(settings or {})
    spark = (
        SparkSession.builder.appName("spotledger").config(map=settings).getOrCreate()
    )
    defaults = dict(SQL_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    else:
        defaults.update(CLUSTER_SQL_DEFAULTS)
    submit_conf = spark.sparkContext.getConf()
    for name, value in defaults.items():
        if name not in settings and not submit_conf.contains(name):
            spark.conf.set(name, value)
    return spark
