"""Classification metrics. The positive class is 1 (on time), and undefined metrics evaluate to 0."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.functions.values import ratio_or_zero
from doorstep.schemas import LABEL

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def predicted_class(score: Column) -> Column:
    """Return 1 if the on-time probability exceeds 0.5, else 0."""
    return (score > 0.5).cast("int")


def in_confusion_cell(cell: str) -> Column:
    """Check whether a scored row's label and prediction match the given confusion matrix cell."""
    label, prediction = CONFUSION_CELLS[cell]
    return (F.col(LABEL) == label) & (F.col("prediction") == prediction)


def confusion_cell_counts() -> list[Column]:
    """Return aggregates for the ``tp``, ``fp``, ``fn`` and ``tn`` counts that the metric expressions read."""
    return [F.count_if(in_confusion_cell(cell)).alias(cell) for cell in CONFUSION_CELLS]


def n_scored() -> Column:
    """Return the total row count of the confusion matrix."""
    return support(0) + support(1)


def support(of_class: int = 1) -> Column:
    """Return the number of rows whose true label is the given class."""
    tp, _, fn = _class_confusion_counts(of_class)
    return tp + fn


def accuracy() -> Column:
    """Return the fraction of correct predictions."""
    return ratio_or_zero(F.col("tp") + F.col("tn"), n_scored())


def precision(of_class: int = 1) -> Column:
    """Return the class's precision, TP / (TP + FP)."""
    tp, fp, _ = _class_confusion_counts(of_class)
    return ratio_or_zero(tp, tp + fp)


def recall(of_class: int = 1) -> Column:
    """Return the class's recall, TP / (TP + FN)."""
    tp, _, fn = _class_confusion_counts(of_class)
    return ratio_or_zero(tp, tp + fn)


def f1(of_class: int = 1) -> Column:
    """Return the harmonic mean of the class's precision and recall."""
    tp, fp, fn = _class_confusion_counts(of_class)
    return ratio_or_zero(2 * tp, 2 * tp + fp + fn)


def class_occurs(of_class: int) -> Column:
    """Check whether any row has the class as its label or prediction."""
    tp, fp, fn = _class_confusion_counts(of_class)
    return tp + fp + fn > 0


def _class_confusion_counts(of_class: int) -> tuple[Column, Column, Column]:
    """Return the true positive, false positive and false negative counts, treating ``of_class`` as positive."""
    tp_col, fp_col, fn_col = ("tp", "fp", "fn") if of_class == 1 else ("tn", "fn", "fp")
    return F.col(tp_col), F.col(fp_col), F.col(fn_col)
