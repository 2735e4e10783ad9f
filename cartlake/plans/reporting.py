"""Logging for end-of-job summary reports."""

import logging

from pyspark.sql import DataFrame, Row

log = logging.getLogger(__name__)


def log_report(title: str, report: DataFrame) -> list[Row]:
    """Collect a summary DataFrame, log each row, and return the rows."""
    rows = report.collect()
    for row in rows:
        log.info(
            "%s: %s",
            title,
            ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
        )
    return rows
