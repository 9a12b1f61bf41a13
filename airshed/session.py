"""SparkSession setup for the CLI. The jobs themselves can run in any session."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.app.name": "airshed",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimise skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs share many sub-plans, so cache more of the generated code.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Readings compress so well that even a file of a few megabytes should be split across several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column takes longer than planning most jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` override ``spark-submit`` options, which override ``DEFAULT_SPARK_CONF``."""
    overrides = list((settings or {}).items()) + (
        [("spark.master", master)] if master else []
    )
    # SparkConf only picks up spark-submit options once the JVM gateway is initialised.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    for key, value in DEFAULT_SPARK_CONF.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
