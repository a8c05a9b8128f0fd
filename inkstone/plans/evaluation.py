"""Evaluation jobs over the per-sample score log of evaluation runs.

Every job starts from ``scored_samples``: each logged row is validated, scored (arg-max prediction, cross-entropy,
softmax) with built-in array expressions right after the scan, and only then de-duplicated on ``score_id``, so
the one big shuffle carries a few scalar columns instead of the 39 logits. Metrics go through the class-count
table of ``inkstone.operators.metrics``; running values over micro-batches use ``ordered_scan`` so a run with
most of the rows still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkstone.functions.classes import file_safe, symbol_of
from inkstone.functions.logits import argmax, cross_entropy, logits_reason, softmax_at, top_margin
from inkstone.operators.metrics import (
    class_counts,
    class_precision,
    class_recall,
    dense_confusion,
    metrics_from_counts,
    per_class,
)
from inkstone.operators.scan import ordered_scan
from inkstone.sources.tables import read_table

# The evaluator's fixed expected number of test micro-batches: floor(10000 / 64).
EXPECTED_TEST_BATCHES = 156

METRICS = ("accuracy", "loss", "precision", "recall", "f1")


def scored_samples(score_log: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``score_id`` with ``usable``, ``reason`` and, for usable rows, ``prediction``, ``loss``,
    ``correct``; ``extra`` may add ``confidence``, ``true_prob`` and ``margin``."""
    reason = logits_reason(F.col("label"), F.col("logits"))
    usable = reason.isNull()
    cols = [
        "score_id",
        "run_id",
        "model_name",
        "tag",
        "micro_batch",
        "position",
        "label",
        reason.alias("reason"),
        usable.alias("usable"),
        F.when(usable, argmax(F.col("logits"))).alias("prediction"),
        F.when(usable, cross_entropy(F.col("logits"), F.col("label"))).alias("loss"),
    ]
    if "confidence" in extra:
        cols.append(F.when(usable, softmax_at(F.col("logits"), argmax(F.col("logits")))).alias("confidence"))
    if "true_prob" in extra:
        cols.append(F.when(usable, softmax_at(F.col("logits"), F.col("label"))).alias("true_prob"))
    if "margin" in extra:
        cols.append(F.when(usable, top_margin(F.col("logits"))).alias("margin"))
    scored = score_log.select(*cols).withColumn("correct", F.col("prediction") == F.col("label"))
    # Rows that share a score_id are copies of one sample, so keeping any one of them is exact.
    return scored.dropDuplicates(["score_id"])


def usable_samples(score_log: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return scored_samples(score_log, extra).where(F.col("usable"))


def validate_scores(score_log: DataFrame) -> DataFrame:
    return scored_samples(score_log).select("score_id", "run_id", "micro_batch", "usable", "reason")


def predictions(score_log: DataFrame) -> DataFrame:
    return usable_samples(score_log).select(
        "score_id", "run_id", "micro_batch", "position", "label", "prediction", "correct"
    )


def losses(score_log: DataFrame) -> DataFrame:
    return usable_samples(score_log).select("score_id", "run_id", "micro_batch", "label", "loss")


def per_batch_metrics(score_log: DataFrame) -> DataFrame:
    counts = class_counts(usable_samples(score_log), ["run_id", "micro_batch"])
    return metrics_from_counts(counts, ["run_id", "micro_batch"])


def pooled_metrics(score_log: DataFrame) -> DataFrame:
    usable = usable_samples(score_log)
    counts = class_counts(usable, ["run_id"])
    batches = usable.select("run_id", "micro_batch").distinct().groupBy("run_id").agg(F.count("*").alias("batches"))
    return (
        metrics_from_counts(counts, ["run_id"])
        .join(batches, "run_id")
        .select("run_id", "n", "batches", *METRICS)
    )


def run_confusion(score_log: DataFrame) -> DataFrame:
    counts = class_counts(usable_samples(score_log), ["run_id"], loss=None)
    return dense_confusion(counts, ["run_id"])


def running_scores(
    batch_metrics: DataFrame, expected_batches: int = EXPECTED_TEST_BATCHES, sample: DataFrame | None = None
) -> DataFrame:
    """Per-batch metrics summed over micro-batches 1..m of the run and divided by a fixed expected count.

    ``sample`` is a table with ``run_id`` and ``micro_batch`` that is quicker to read than the metrics.
    """
    scanned = ordered_scan(
        batch_metrics.select("run_id", "micro_batch", *METRICS),
        ["run_id"],
        ["micro_batch"],
        rank="batches",
        totals={m: f"sum_{m}" for m in METRICS},
        sample=sample,
    )
    return scanned.select(
        "run_id",
        "micro_batch",
        "batches",
        *[(F.col(f"sum_{m}") / F.lit(float(expected_batches))).alias(f"test_{m}") for m in METRICS],
    )


def cumulative_cells(score_log: DataFrame) -> DataFrame:
    """Confusion counts of each run as of each of its micro-batches, cells with n > 0 only.

    Micro-batches are numbered densely per run; each cell's running count is valid from the batch where it
    changes until the next change, and that interval is expanded onto the run's batches, which is exactly the
    output and nothing more.
    """
    usable = usable_samples(score_log)
    cells = usable.groupBy("run_id", "micro_batch", "label", "prediction").agg(F.count(F.lit(1)).alias("cnt"))
    batches = ordered_scan(
        cells.select("run_id", "micro_batch").distinct(), ["run_id"], ["micro_batch"], rank="r", sample=score_log)
    last = batches.groupBy("run_id").agg(F.max("r").alias("last_r"))
    changes = cells.join(batches, ["run_id", "micro_batch"]).select("run_id", "label", "prediction", "r", "cnt")
    running = ordered_scan(
        changes, ["run_id", "label", "prediction"], ["r"], totals={"cnt": "n"}, lead="next_r"
    ).join(last, "run_id")
    spans = running.select(
        "run_id",
        "label",
        "prediction",
        F.col("n").cast("long").alias("n"),
        F.explode(F.sequence(F.col("r"), F.coalesce(F.col("next_r") - 1, F.col("last_r")))).alias("r"),
    )
    return spans.join(batches, ["run_id", "r"]).select("run_id", "micro_batch", "label", "prediction", "n")


def class_report(score_log: DataFrame) -> DataFrame:
    counts = class_counts(usable_samples(score_log), ["run_id"], loss=None)
    return per_class(counts, ["run_id"]).select(
        "run_id",
        F.col("cls").cast("int").alias("label"),
        symbol_of(F.col("cls")).alias("symbol"),
        F.col("actual").cast("long").alias("actual"),
        F.col("predicted").cast("long").alias("predicted"),
        F.col("correct").cast("long").alias("correct"),
        class_precision().alias("precision"),
        class_recall().alias("recall"),
    )


def most_confused(score_log: DataFrame, k: int = 5) -> DataFrame:
    counts = class_counts(usable_samples(score_log), ["run_id"], loss=None)
    wrong = counts.where(F.col("label") != F.col("prediction"))
    order = Window.partitionBy("run_id").orderBy(F.desc("n"), "label", "prediction")
    return (
        wrong.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(
            "run_id",
            F.col("rank").cast("int").alias("rank"),
            "label",
            "prediction",
            symbol_of(F.col("label")).alias("label_symbol"),
            symbol_of(F.col("prediction")).alias("prediction_symbol"),
            F.col("n").cast("long").alias("n"),
        )
    )


def wrong_predictions(score_log: DataFrame) -> DataFrame:
    return (
        usable_samples(score_log)
        .where(~F.col("correct"))
        .select(
            "score_id",
            "run_id",
            "model_name",
            "tag",
            "micro_batch",
            symbol_of(F.col("label")).alias("label_symbol"),
            symbol_of(F.col("prediction")).alias("prediction_symbol"),
        )
    )


def label_symbols(score_log: DataFrame) -> DataFrame:
    return usable_samples(score_log).select(
        "score_id",
        "label",
        "prediction",
        symbol_of(F.col("label")).alias("label_symbol"),
        symbol_of(F.col("prediction")).alias("prediction_symbol"),
    )


def confidences(score_log: DataFrame) -> DataFrame:
    return usable_samples(score_log, ("confidence", "true_prob", "margin")).select(
        "score_id", "run_id", "prediction", "confidence", "true_prob", "margin"
    )


def calibration(score_log: DataFrame, bins: int = 10) -> DataFrame:
    """Accuracy against mean confidence per run and confidence bin, with each run's calibration error.

    The error is the mean gap between the two over a run's samples, bin by bin; it shows how far the confidence of
    a run can be trusted. Samples with an infinite logit have no meaningful confidence and are left out.
    """
    infinite = F.exists("logits", lambda z: F.abs(z) == float("inf"))
    finite = score_log.where(~F.coalesce(infinite, F.lit(False)))
    binned = usable_samples(finite, ("confidence",)).withColumn(
        "bin", F.least(F.floor(F.col("confidence") * bins), F.lit(bins - 1)).cast("int"))
    per_bin = binned.groupBy("run_id", "bin").agg(
        F.count("*").alias("n"),
        F.avg("confidence").alias("mean_confidence"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    ).withColumn("gap", F.col("mean_confidence") - F.col("accuracy"))
    run = Window.partitionBy("run_id")
    error = F.sum(F.col("n") * F.abs("gap")).over(run) / F.sum("n").over(run)
    return per_bin.select("*", error.alias("run_error"))


def highest_loss(score_log: DataFrame, k: int = 10) -> DataFrame:
    """Top-k losses per run; the rank filter lets Spark keep a per-task top-k before the shuffle."""
    order = Window.partitionBy("run_id").orderBy(F.desc("loss"), "score_id")
    return (
        usable_samples(score_log)
        .select("run_id", "score_id", "label", "prediction", "loss")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("run_id", F.col("rank").cast("int").alias("rank"), "score_id", "label", "prediction", "loss")
    )


def first_per_predicted_class(score_log: DataFrame, k: int = 10) -> DataFrame:
    order = Window.partitionBy("run_id", "micro_batch", "prediction").orderBy("position", "score_id")
    return (
        usable_samples(score_log)
        .select("run_id", "micro_batch", "prediction", "position", "score_id", "label")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("run_id", "micro_batch", "prediction", F.col("rank").cast("int").alias("rank"), "score_id", "label")
    )


def sheet_captions(first_ten: DataFrame) -> DataFrame:
    """Caption and file name of each per-class sample sheet, from the first-ten table (at most 10 rows a group)."""
    grouped = first_ten.groupBy("run_id", "micro_batch", "prediction").agg(
        F.array_sort(F.collect_list(F.struct("rank", "label"))).alias("members")
    )
    quoted = F.transform(F.col("members"), lambda m: F.concat(F.lit("'"), symbol_of(m["label"]), F.lit("'")))
    return grouped.select(
        "run_id",
        "micro_batch",
        "prediction",
        F.concat(
            F.lit("Predicted: "),
            symbol_of(F.col("prediction")),
            F.lit(" | True: ["),
            F.array_join(quoted, ", "),
            F.lit("]"),
        ).alias("caption"),
        F.concat(F.lit("predicted_class_"), file_safe(symbol_of(F.col("prediction"))), F.lit(".png")).alias(
            "file_name"
        ),
    )


def loss_quantiles(score_log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact counts and approximate p50 / p99 of loss per run (rank error about n / accuracy)."""
    return (
        usable_samples(score_log)
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("loss", 0.5, accuracy).alias("p50"),
            F.percentile_approx("loss", 0.99, accuracy).alias("p99"),
        )
    )


def tag_audit(score_log: DataFrame, inventory: DataFrame) -> DataFrame:
    """Each (model_name, tag) named by the score log, with whether that checkpoint is stored and complete."""
    named = (
        score_log.select("score_id", "model_name", "tag")
        .dropDuplicates(["score_id"])
        .groupBy("model_name", "tag")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    stored = inventory.select("model_name", "tag", F.col("complete"), F.lit(True).alias("stored"))
    return named.join(stored, ["model_name", "tag"], "left").select(
        "model_name",
        "tag",
        "rows",
        F.coalesce(F.col("stored"), F.lit(False)).alias("stored"),
        F.coalesce(F.col("complete"), F.lit(False)).alias("complete"),
    )


def write_latest_confusion(matrix: DataFrame, path: str) -> None:
    """Replace the stored matrix of each run present in ``matrix``; other runs' matrices stay."""
    (
        matrix.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(path)
    )


def score_report_lines(running: DataFrame) -> DataFrame:
    """The five-line score report of each run after its latest micro-batch: ``run_id, report``."""
    latest = running.groupBy("run_id").agg(F.max_by(F.struct(*[f"test_{m}" for m in METRICS]), "micro_batch").alias("s"))
    return latest.select(
        "run_id",
        F.concat_ws(
            "\n",
            F.format_string("Test Accuracy: %s", F.col("s.test_accuracy")),
            F.format_string("Test Loss: %s", F.col("s.test_loss")),
            F.format_string("Test Precision: %s", F.col("s.test_precision")),
            F.format_string("Test Recall: %s", F.col("s.test_recall")),
            F.format_string("Test F1 Score: %s", F.col("s.test_f1")),
        ).alias("report"),
    )


def write_score_reports(running: DataFrame, path: str) -> None:
    """Rewrite each run's report as one text file under ``path/run_id=<id>/``."""
    (
        score_report_lines(running)
        .repartition("run_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .text(path)
    )


# Jobs over a dataset folder: each reads the tables it needs and returns the result lazily.


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log")


def validate_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_scores(_scores(spark, data_dir))


def argmax_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions(_scores(spark, data_dir))


def cross_entropy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return losses(_scores(spark, data_dir))


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_batch_metrics(_scores(spark, data_dir))


def evaluation_scores_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    return pooled_metrics(_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_confusion(_scores(spark, data_dir))


def running_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_scores(per_batch_metrics(_scores(spark, data_dir)), sample=_scores(spark, data_dir))


def cumulative_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return cumulative_cells(_scores(spark, data_dir))


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_report(_scores(spark, data_dir))


def top_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_confused(_scores(spark, data_dir))


def misclassified_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return wrong_predictions(_scores(spark, data_dir))


def decode_label_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_symbols(_scores(spark, data_dir))


def softmax_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return confidences(_scores(spark, data_dir))


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibration(_scores(spark, data_dir))


def hardest_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return highest_loss(_scores(spark, data_dir))


def first_ten_per_predicted_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_per_predicted_class(_scores(spark, data_dir))


def sample_sheet_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheet_captions(first_per_predicted_class(_scores(spark, data_dir)))


def approx_loss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return loss_quantiles(_scores(spark, data_dir))


def score_tag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    from inkstone.plans.checkpoints import inventory

    return tag_audit(_scores(spark, data_dir), inventory(read_table(spark, data_dir, "checkpoint_tensors")))
