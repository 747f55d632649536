"""Run metrics reporting for logs and monitoring."""

from __future__ import annotations

import json
import logging

from pyspark.sql import SparkSession

from linkloom.runtime.files import write_file
from linkloom.runtime.workspace import new_shared_path

log = logging.getLogger(__name__)


def report_metrics(
    spark: SparkSession, path: str | None, **metrics: float | None
) -> None:
    """Log ``metrics`` and write them to a new JSON file, by default in the shared folder."""
    path = path or f"{new_shared_path(spark, 'metrics')}.json"
    payload = json.dumps(metrics)
    log.info("%s: %s", path, payload)
    write_file(spark, path, f"{payload}\n")
