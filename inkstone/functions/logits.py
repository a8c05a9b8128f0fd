"""Column expressions over a logits array: validation, arg-max, cross-entropy and softmax.

All of them are built-in Spark expressions, so they run in the JVM next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from inkstone.functions.classes import NUM_CLASSES


def logits_reason(label: Column, logits: Column, num_classes: int = NUM_CLASSES) -> Column:
    """First reason a logged sample cannot be scored, or null when it is usable."""
    bad_element = F.exists(logits, lambda z: z.isNull() | F.isnan(z))
    return (
        F.when(label.isNull(), F.lit("label_missing"))
        .when((label < 0) | (label >= num_classes), F.lit("label_range"))
        .when(logits.isNull(), F.lit("logits_missing"))
        .when(F.size(logits) != num_classes, F.lit("logits_length"))
        .when(bad_element, F.lit("logits_nan"))
    )


def argmax(logits: Column) -> Column:
    """0-based index of the largest element; the first one wins on ties."""
    return (F.array_position(logits, F.array_max(logits)) - 1).cast("int")


def logsumexp_shift(logits: Column) -> Column:
    """ln(sum(exp(z - max z))), which is at least 0."""
    top = F.array_max(logits).cast("double")
    return F.log(F.aggregate(logits, F.lit(0.0).cast("double"), lambda acc, z: acc + F.exp(-_below(top, z))))


def _below(top: Column, z: Column) -> Column:
    """How far ``z`` lies below the maximum: 0 for the maximum itself, also when it is infinite."""
    return F.when(z.cast("double") == top, F.lit(0.0)).otherwise(top - z.cast("double"))


def cross_entropy(logits: Column, label: Column) -> Column:
    """ln(sum exp(z)) - z[label], written as (max - z[label]) + ln(sum exp(z - max)) so it never goes negative."""
    top = F.array_max(logits).cast("double")
    picked = F.try_element_at(logits, label + 1).cast("double")
    return _below(top, picked) + logsumexp_shift(logits)


def softmax_at(logits: Column, index: Column) -> Column:
    """Softmax probability of one class."""
    top = F.array_max(logits).cast("double")
    picked = F.try_element_at(logits, index + 1).cast("double")
    return F.exp(-_below(top, picked) - logsumexp_shift(logits))


def top_margin(logits: Column) -> Column:
    """Largest minus second largest value (0 when the maximum is tied)."""
    ordered = F.sort_array(logits, asc=False)
    return (F.element_at(ordered, 1).cast("double") - F.element_at(ordered, 2).cast("double"))
