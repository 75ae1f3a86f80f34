"""Per-row loss functions and helpers for model outputs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def argmax(outputs: Column) -> Column:
    """Return the zero-based index of the maximum output, taking the first on ties."""
    return (F.array_position(outputs, F.array_max(outputs)) - 1).cast("int")


def smooth_l1(error: Column) -> Column:
    return F.when(F.abs(error) < 1, error * error / 2).otherwise(F.abs(error) - 0.5)


def cross_entropy(logits: Column, target: Column, max_logit: Column) -> Column:
    """Return the softmax cross-entropy for class index `target`, subtracting `max_logit` for numerical stability."""
    sum_exp = F.aggregate(
        logits, F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
    )
    return F.log(sum_exp) + (max_logit - F.get(logits, target))
