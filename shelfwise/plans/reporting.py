"""Logging and reporting of data quality findings."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame

from shelfwise.plans.scratch import shared_folder

log = logging.getLogger("shelfwise")

MAX_LOGGED_ROWS = 200


def report_findings(title: str, findings: DataFrame) -> None:
    """Log a warning per finding, up to ``MAX_LOGGED_ROWS``. Beyond that, write all to Parquet and log the path."""
    first_rows = findings.take(MAX_LOGGED_ROWS + 1)
    for finding in first_rows[:MAX_LOGGED_ROWS]:
        details = ", ".join(
            f"{name}={value}"
            for name, value in finding.asDict().items()
            if value is not None
        )
        log.warning("%s: %s", title, details)
    if len(first_rows) > MAX_LOGGED_ROWS:
        path = f"{shared_folder(findings.sparkSession)}/shelfwise-report-{uuid4().hex}"
        findings.write.parquet(path)
        log.warning("%s: there are more; the whole list is the table %s", title, path)
