"""SparkSession setup tuned for these jobs. Results do not depend on these settings."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.app.name": "bidloom",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # HTML compresses about tenfold and is expensive to parse, so split even small files into multiple partitions.
    "spark.sql.files.openCostInBytes": "512k",
    # Keep generated code cached: a job has a few dozen stages, and streaming repeats them for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column operation triples the time spent building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override the ``spark-submit`` config, which overrides ``DEFAULTS``."""
    settings = settings or {}
    # The spark-submit config is only visible once the JVM is attached, and memory must be configured before it starts.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(settings.items()))
    conf = SparkConf()
    for key, value in DEFAULTS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).config(map=settings).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, as small ones mostly wait. All finish before any error is raised."""
    inherit_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_session(action))
            for action in actions
        ]
    return [future.result() for future in futures]
