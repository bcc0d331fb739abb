"""Shared check for skipping a job whose upstream table does not exist yet."""

import logging

from cupel.sinks.table import Table

log = logging.getLogger(__name__)


def warn_if_missing(upstream: Table, job_name: str) -> bool:
    """Log a warning and return True if the table does not exist, e.g. before the first load.

    Only a missing table skips a job. Any other table error propagates and fails it.
    """
    missing = not upstream.exists()
    if missing:
        log.warning(
            "%s does not exist, so %s has nothing to do", upstream.name, job_name
        )
    return missing
