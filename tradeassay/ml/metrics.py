"""Evaluation metrics for binary classifiers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from tradeassay.functions.columns import explode_records, safe_divide


def classification_metrics(
    df: DataFrame, label_col: str, predictions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per model with confusion matrix counts, accuracy, precision, recall and F1.

    All models are evaluated in a single pass. Rows with a label other than 0 or 1, or with a null
    prediction, are excluded. A metric with a zero denominator is 0.
    """
    is_positive = col(label_col) == 1
    confusion_df = df.filter(col(label_col).isin(0, 1)).select(
        explode_records(
            {
                "model": name,
                "tp": count_if(predicted & is_positive),
                "fp": count_if(predicted & ~is_positive),
                "fn": count_if(~predicted & is_positive),
                "tn": count_if(~predicted & ~is_positive),
            }
            for name, predicted in predictions.items()
        )
    )
    tp, fp, fn, tn = (col(name) for name in ("tp", "fp", "fn", "tn"))
    return confusion_df.withColumns(
        {
            "accuracy": safe_divide(tp + tn, tp + fp + fn + tn),
            "precision": safe_divide(tp, tp + fp),
            "recall": safe_divide(tp, tp + fn),
            "f1_score": safe_divide(2 * tp, 2 * tp + fp + fn),
        }
    )
