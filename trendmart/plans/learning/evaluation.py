"""Report model evaluation metrics on holdout data."""

import json
import logging

from pyspark.sql import Column, DataFrame

from trendmart.storage import StoragePath

log = logging.getLogger(__name__)

# One in this many labelled examples is held out for testing. All of them still get a prediction.
HOLDOUT_EVERY = 5


def report_metrics(
    root: StoragePath, name: str, results: DataFrame, **metrics: Column
) -> dict:
    """Aggregate ``results`` into metrics, log them, and write ``metrics/<name>.json``."""
    values = (
        results.agg(*(metric.alias(key) for key, metric in metrics.items()))
        .first()
        .asDict()
    )
    log.info("%s: %s", name, values)
    (root / "metrics" / f"{name}.json").write_text(json.dumps(values))
    return values
