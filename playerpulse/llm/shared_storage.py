"""Intermediate results in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from playerpulse.tables import checkpoint_folder, saved

__all__ = ["new_folder", "saved"]


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{checkpoint_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
