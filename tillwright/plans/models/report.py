"""Evaluation metrics stored alongside each model."""

import logging
from collections.abc import Mapping

from tillwright.sources.store import Table, TableStore, Transaction

log = logging.getLogger(__name__)

QUALITY = Table("model_quality", "metric string, value double")


def report_quality(tx: Transaction, metrics: Mapping[str, float | None]) -> None:
    """Log the metrics and store them in the same commit as the model."""
    log.info(
        "model quality: %s",
        ", ".join(f"{name} = {value}" for name, value in metrics.items()),
    )
    rows = [
        (name, None if value is None else float(value))
        for name, value in metrics.items()
    ]
    tx.replace_with_rows(QUALITY, rows)


def read_quality(store: TableStore) -> dict[str, float | None]:
    """Return the metrics stored by the latest run."""
    return dict(store.read(QUALITY).collect())
