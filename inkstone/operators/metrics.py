"""Classification metrics from a count table, so that every metric is an aggregate over at most 39 x 39 cells.

``class_counts`` collapses scored rows into ``(group..., label, prediction, n, loss_sum)``; the partial aggregate
runs map-side, so only cell counts cross the shuffle. Accuracy, mean loss, macro precision and recall and their
harmonic F1 all derive from that table, for any grouping (a micro-batch, a run, a stream batch).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkstone.functions.classes import NUM_CLASSES


def class_counts(df: DataFrame, groups: Sequence[str], loss: str | None = "loss") -> DataFrame:
    """``groups..., label, prediction, n, loss_sum`` from rows with label, prediction and (optionally) loss."""
    loss_sum = F.sum(loss).alias("loss_sum") if loss else F.lit(None).cast("double").alias("loss_sum")
    return df.groupBy(*groups, "label", "prediction").agg(F.count(F.lit(1)).alias("n"), loss_sum)


def per_class(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """``groups..., cls, actual, predicted, correct, loss_sum`` for every class present as a label or a prediction.

    Each cell contributes once as its label's row and once as its prediction's row, through a generator, so the
    count table is read once.
    """
    hit = F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(F.lit(0)).cast("long")
    zero = F.lit(0).cast("long")
    loss = F.coalesce(F.col("loss_sum").cast("double"), F.lit(0.0))
    sides = F.array(
        F.struct(F.col("label").alias("cls"), F.col("n").alias("actual"), zero.alias("predicted"), hit.alias("correct"), loss.alias("loss_sum")),
        F.struct(F.col("prediction").alias("cls"), zero.alias("actual"), F.col("n").alias("predicted"), zero.alias("correct"), F.lit(0.0).alias("loss_sum")),
    )
    return (
        counts.select(*groups, F.inline(sides))
        .groupBy(*groups, "cls")
        .agg(
            F.sum("actual").alias("actual"),
            F.sum("predicted").alias("predicted"),
            F.sum("correct").alias("correct"),
            F.sum("loss_sum").alias("loss_sum"),
        )
    )


def class_precision() -> F.Column:
    return F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).otherwise(F.lit(0.0))


def class_recall() -> F.Column:
    return F.when(F.col("actual") > 0, F.col("correct") / F.col("actual")).otherwise(F.lit(0.0))


def harmonic_f1(precision: F.Column, recall: F.Column) -> F.Column:
    """2PR / (P + R) of the macro means, or 0 when both are 0."""
    return F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(F.lit(0.0))


def metrics_from_counts(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """``groups..., n, accuracy, loss, precision, recall, f1`` for each group in a count table.

    Macro precision and recall average over the classes present in the group as a label or a prediction, with
    0/0 taken as 0; F1 is the harmonic mean of those two means.
    """
    classes = per_class(counts, groups)
    out = classes.groupBy(*groups).agg(
        F.sum("actual").alias("n"),
        F.sum("correct").alias("correct"),
        F.sum("loss_sum").alias("loss_sum"),
        F.avg(class_precision()).alias("precision"),
        F.avg(class_recall()).alias("recall"),
    )
    return out.select(
        *groups,
        F.col("n").cast("long").alias("n"),
        (F.col("correct") / F.col("n")).alias("accuracy"),
        (F.col("loss_sum") / F.col("n")).alias("loss"),
        F.col("precision"),
        F.col("recall"),
        harmonic_f1(F.col("precision"), F.col("recall")).alias("f1"),
    )


def dense_confusion(counts: DataFrame, groups: Sequence[str], num_classes: int = NUM_CLASSES) -> DataFrame:
    """Every (label, prediction) cell of each group, zeros included: ``groups..., label, prediction, n``.

    The observed cells of a group, at most 39 x 39, are gathered into one map, and a generator lays them out on the
    full grid, so the count table is read once. Without ``groups`` an empty table gives a grid of zeros.
    """
    number = F.col("label") * num_classes + F.col("prediction")
    summed = counts.groupBy(*groups, number.cast("int").alias("number")).agg(F.sum("n").alias("n"))
    observed = summed.groupBy(*groups).agg(F.map_from_entries(F.collect_list(F.struct("number", "n"))).alias("observed"))
    cells = observed.select(*groups, "observed", F.explode(F.sequence(F.lit(0), F.lit(num_classes**2 - 1))).alias("cell"))
    return cells.select(
        *groups,
        (F.col("cell") / num_classes).cast("int").alias("label"),
        (F.col("cell") % num_classes).cast("int").alias("prediction"),
        F.coalesce(F.col("observed")[F.col("cell")], F.lit(0)).cast("long").alias("n"),
    )
