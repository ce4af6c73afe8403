"""Classification metrics as expressions over the confusion matrix counts ``tp``, ``fp``, ``fn`` and ``tn``."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, zeroifnull

from aftercare.functions.cells import safe_divide

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")


def class_metrics() -> dict[str, Column]:
    """Return all metric expressions by name. A zero denominator gives 0, except in ``followups_per_hit``."""
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    recall = safe_divide(tp, tp + fn)
    specificity = safe_divide(tn, tn + fp)

    def f_score(beta: float) -> Column:
        weighted_tp = (1 + beta**2) * tp
        return zeroifnull(safe_divide(weighted_tp, weighted_tp + beta**2 * fn + fp))

    return {
        "accuracy": zeroifnull(safe_divide(tp + tn, tp + fp + fn + tn)),
        "precision": zeroifnull(safe_divide(tp, tp + fp)),
        "recall": zeroifnull(recall),
        "specificity": zeroifnull(specificity),
        "f1": f_score(1.0),
        "f2": f_score(2.0),
        "f05": f_score(0.5),
        "balanced_accuracy": coalesce((recall + specificity) / 2, recall, specificity),
        "followups_per_hit": safe_divide(tp + fp, tp),
    }


def metrics_schema_ddl(*metrics: str) -> str:
    """Return the DDL schema for the confusion matrix counts followed by the given metrics."""
    return ", ".join(
        [
            *(f"{name} bigint" for name in CONFUSION_COLUMNS),
            *(f"{name} double" for name in metrics),
        ]
    )
