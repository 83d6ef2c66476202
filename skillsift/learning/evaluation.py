"""Evaluate predictions on held-out rows in the same pass that computes them."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from skillsift.operators.staging import stage_with_metrics

log = logging.getLogger(__name__)


class EvaluationResult(NamedTuple):
    """Predictions and their evaluation scores; a score is None if there was no data to evaluate."""

    predictions: DataFrame
    scores: dict[str, float | None]


def evaluate(
    model_name: str, predictions: DataFrame, **metrics: Column
) -> EvaluationResult:
    """Stage the predictions, compute the aggregate `metrics` in the same pass, and log them."""
    staged, scores = stage_with_metrics(predictions, **metrics)
    return EvaluationResult(staged, log_scores(model_name, scores))


def log_scores(
    model_name: str, scores: dict[str, float | None]
) -> dict[str, float | None]:
    """Log and return a model's scores on held-out data."""
    log.info("Held-out scores of %s: %s", model_name, scores)
    return scores
