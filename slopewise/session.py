"""SparkSession configuration tuned for these jobs. Job results do not depend on these settings."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column expression makes plan construction about 8x slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Running several jobs or batches exceeds Spark's default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Let Spark clean up checkpoints of intermediate results once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Use a shuffled hash join to avoid a sort when every partition of the lookup table is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

_settings_lock = threading.RLock()


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The given settings override `SETTINGS`."""
    return (
        SparkSession.builder.appName("slopewise")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings while Spark reads them, restoring the original values on exit."""
    with _settings_lock:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
