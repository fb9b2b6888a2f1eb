"""Session settings of the Python stages."""

from __future__ import annotations

from pyspark.sql import SparkSession

from pairforge.session import bound_batches, ship_package


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable in workers, and bound the texts they get at once."""
    ship_package(spark)
    bound_batches(spark)
