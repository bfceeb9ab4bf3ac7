"""Evaluate predictions on held-out sales."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from deedflow.scaling.checkpoints import checkpoint_with_metrics

# Default train/test split: models are trained on sales before this date and tested on the rest.
TEST_START_DATE = date(2024, 1, 1)

SEED = 7


@dataclass(frozen=True)
class ScoredPredictions:
    """Predictions with model and baseline scores. The scores are ``None`` if there is no held-out data."""

    predictions: DataFrame
    metric: str
    model: float | None
    baseline: float | None

    def report(self) -> DataFrame:
        """Print both scores to stderr, regardless of the logging configuration, and return the predictions."""
        print(
            f"Held-out {self.metric}: model {self.model}, baseline {self.baseline}",
            file=sys.stderr,
        )
        return self.predictions


def score(
    df: DataFrame, columns: Sequence[str], metric: str, model: str, baseline: str
) -> ScoredPredictions:
    """Checkpoint the predictions and select ``columns``, computing both score aggregates in the same pass."""
    predictions, scores = checkpoint_with_metrics(df, model=model, baseline=baseline)
    return ScoredPredictions(predictions.select(*columns), metric, **scores)
