"""Evaluate published predictions against realised market outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.functions import clock
from barloom.functions.frames import aggregate, with_columns, round_doubles, select
from barloom.functions.numeric import double, is_finite, safe_divide
from barloom.operators.classifier import reaches_target
from barloom.operators.features import PLACES

OUTCOMES = {
    "true_positives": "positive AND hit",
    "false_positives": "positive AND NOT hit",
    "false_negatives": "NOT positive AND hit",
    "true_negatives": "NOT positive AND NOT hit",
}


def weekly_scorecard(labelled: DataFrame, threshold: float) -> DataFrame:
    """Compute prediction counts, the confusion matrix (``OUTCOMES``) and ``accuracy`` per strategy and week.

    A prediction is positive above ``threshold``, and is a hit if the price reached ``target_pct`` within the strategy's
    horizon. It counts as ``judged`` only if its labels are complete and it has a finite target, a side and a horizon.
    """
    outcomes = select(
        round_doubles(labelled, PLACES, but=["target_pct"]),
        "strategy",
        week_start=clock.week_start("to_date(cutoff)"),
        positive=f"classifier_prediction > {double(threshold)}",
        hit=f"if(label_complete AND {is_finite('target_pct')}, {reaches_target('target_pct')}, NULL)",
    )
    count_exprs = {
        name: f"count_if({condition})" for name, condition in OUTCOMES.items()
    }
    weekly_counts = aggregate(
        outcomes,
        ["strategy", "week_start"],
        predictions="count(*)",
        judged="count(hit)",
        **count_exprs,
    )
    return with_columns(
        weekly_counts, accuracy=safe_divide("true_positives + true_negatives", "judged")
    )
