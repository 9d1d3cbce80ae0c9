"""Spark session factories for the CLI and tests. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Tree learners shuffle many small objects, which Java serialization handles slowly.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Learners checkpoint their training data; clean up the files once the model is fitted.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job exceeds the default codegen cache of 100 classes, and later jobs reuse many.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Isolation gives each cloned session its own class loader, preventing reuse of compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the master configured by ``spark-submit``."""
    builder = SparkSession.builder.appName("kitchenwatch")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def create_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session that parallelizes even small tables across all its cores."""
    return create_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.files.openCostInBytes": "256k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
            **(settings or {}),
        }
    )
