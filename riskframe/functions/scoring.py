"""Expressions that convert predicted risk to a credit score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores range from 300 to 850.
LOWEST_SCORE = 300.0
SCORE_RANGE = 550.0


def is_probability(value: Column) -> Column:
    """Return whether the value is in ``[0, 1]``. False for NaN."""
    return value.between(0.0, 1.0)


def score_from_risk(risk: Column) -> Column:
    """Map ``risk`` to a score from 850 (no risk) to 300 (certain default); null outside [0, 1]."""
    return F.when(is_probability(risk), LOWEST_SCORE + (1.0 - risk) * SCORE_RANGE)
