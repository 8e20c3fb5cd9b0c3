"""DataFrame caching for multi-pass computations."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the block exits. Partitions spill to disk and are recomputed after executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
