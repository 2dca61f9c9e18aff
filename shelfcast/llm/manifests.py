"""Small JSON manifests that store a fitted model or mark a data directory as complete."""

import json
from collections.abc import Mapping
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from shelfcast.runtime import filesystem


def write_manifest(spark: SparkSession, path: str, content: Mapping[str, Any]) -> None:
    """Write a manifest atomically, serializing arrays as lists. Raise if it already exists."""
    if filesystem.exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    filesystem.write_text_atomically(
        spark, path, json.dumps(content, default=np.ndarray.tolist)
    )


def read_manifest(spark: SparkSession, path: str, description: str) -> dict[str, Any]:
    """Read a manifest. If it is missing, the error message includes ``description``."""
    filesystem.require_path(spark, path, description)
    return json.loads(filesystem.read_text(spark, path))
