"""Job defaults, and connection settings read from the Spark configuration."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

# Rows per export page, and messages per batch for the fail-fast consumer.
PAGE_SIZE = 5000
STRICT_BATCH_SIZE = 100

_BATCH_SIZE_PER_CORE = 250_000

# Runs on a copy of the reporting table use this timestamp so that their outputs are comparable.
FIXED_CLOCK_TIME = datetime(2025, 12, 1)

PREFIX = "spark.cadreflow"


def get_default_batch_size(spark: SparkSession) -> int:
    """Return a batch size that keeps all cores busy and fits on the executors once decoded."""
    return spark.sparkContext.defaultParallelism * _BATCH_SIZE_PER_CORE


def require_positive(**sizes: int | None) -> None:
    """Raise ValueError if any job argument is below 1. None is allowed and means the default."""
    for name, size in sizes.items():
        if size is not None and size < 1:
            raise ValueError(f"{name} must be positive, not {size}")


def get_setting(spark: SparkSession, name: str) -> str | None:
    """Return the value of ``spark.cadreflow.<name>``, or None if it is unset or empty."""
    return spark.conf.get(f"{PREFIX}.{name}", None) or None


def get_secret(spark: SparkSession, name: str) -> str | None:
    """Read a secret from the mounted file named by ``<name>File``, or else from `get_setting`."""
    path = get_setting(spark, f"{name}File")
    return (
        Path(path).read_text("utf-8").rstrip("\r\n")
        if path
        else get_setting(spark, name)
    )


def get_settings_by_group(spark: SparkSession, group: str) -> dict[str, str]:
    """Return all ``spark.cadreflow.<group>.<name>`` settings, keyed by name."""
    prefix = f"{PREFIX}.{group}."
    entries = spark.conf.getAll.items()
    return {
        name.removeprefix(prefix): value
        for name, value in entries
        if name.startswith(prefix)
    }
