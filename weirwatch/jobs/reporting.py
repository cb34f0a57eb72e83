"""Run metrics that batch jobs write alongside their output."""

from __future__ import annotations

import logging

from weirwatch.sources.folders import Folder, NumberedEntries

log = logging.getLogger(__name__)


def report(output: Folder, job: str, **metrics) -> dict:
    """Log a run's metrics, save them as JSON under ``reports/<job>``, and return them."""
    NumberedEntries(output / "reports" / job, "run").add(
        lambda staging_path: staging_path.write_json(metrics)
    )
    log.info("%s: %s", job, metrics)
    return metrics
