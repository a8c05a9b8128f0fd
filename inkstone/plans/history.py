"""Training-run bookkeeping: settings validation, the de-duplicated step log, step and epoch numbering,
checkpoint tags, smoothed metric history and learning curves.

The step log has one row per trainer micro-batch, with repeats after restarts. Step numbers and running means
come from ``ordered_scan``, so a run holding most of the log still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.operators.scan import ordered_scan
from inkstone.sources.tables import read_table

METRICS = ("accuracy", "loss", "precision", "recall", "f1")

# Keyword settings a run accepts, the JSON type each must have, and the default used when it is absent.
SETTINGS = {
    "num_samples": ("number", 50000),
    "max_epochs": ("positive_int", 10),
    "batch_size": ("positive_int", 64),
    "learning_rate": ("positive_number", 0.001),
    "ckpt_interval": ("positive_int", 1),
    "ckpt_interval_batch": ("positive_int_or_null", 1000),
    "load_model": ("string", None),
    "ckpt_dir": ("string", None),
    "model_name": ("string", None),
    "cache_path": ("string", None),
    "verbose": ("boolean", None),
}

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

LARGEST_INT = 2**31 - 1
# Steps per block when a checkpoint gathers the history of all earlier steps.
HISTORY_BLOCK = 1024


def _kind_ok(kind: str, vtype: Column, value: Column) -> Column:
    is_int = vtype.isin(*_INTEGER_TYPES)
    is_number = is_int | vtype.startswith("DECIMAL") | vtype.isin("DOUBLE", "FLOAT")
    as_double = F.try_variant_get(value, "$", "double")
    if kind == "number":
        return is_number
    if kind == "positive_number":
        return is_number & (as_double > 0)
    fits = is_int & (as_double > 0) & (as_double <= LARGEST_INT)
    if kind == "positive_int":
        return fits
    if kind == "positive_int_or_null":
        return (vtype == "VOID") | fits
    if kind == "string":
        return vtype == "STRING"
    if kind == "boolean":
        return vtype == "BOOLEAN"
    raise ValueError(kind)


def validate_settings(train_runs: DataFrame) -> DataFrame:
    """Parse each run's JSON settings, list its problems and fill the documented defaults.

    JSON is parsed once into a VARIANT; each value's JSON type comes from ``schema_of_variant``, so a number
    written as a string is told apart from a number.
    """
    # In brackets, anything after the object makes the text no valid array of one value.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("settings"), F.lit("]")))
    v = F.when(F.try_variant_get(listed, "$[1]", "variant").isNull(), F.try_variant_get(listed, "$[0]", "variant"))
    parsed = train_runs.select("run_id", v.alias("v"), F.json_object_keys("settings").alias("keys"))
    is_object = F.schema_of_variant("v").startswith("OBJECT")
    allowed = F.array(*[F.lit(k) for k in SETTINGS])
    unknown = F.transform(
        F.filter(F.col("keys"), lambda k: ~F.array_contains(allowed, k)), lambda k: F.concat(F.lit("unknown_key:"), k)
    )
    bad = []
    for key, (kind, _) in SETTINGS.items():
        value = F.variant_get(F.col("v"), f"$.{key}", "variant")
        vtype = F.schema_of_variant(value)
        bad.append(F.when(value.isNotNull() & ~_kind_ok(kind, vtype, value), F.lit(f"bad_type:{key}")))
    problems = F.when(
        F.col("v").isNull() | ~is_object | F.col("keys").isNull(), F.array(F.lit("unparsable"))
    ).otherwise(F.array_sort(F.concat(unknown, F.array_compact(F.array(*bad)))))
    checked = parsed.select("run_id", "v", problems.alias("problems"))
    valid = F.size("problems") == 0

    def setting(key: str, spark_type: str) -> Column:
        default = SETTINGS[key][1]
        got = F.try_variant_get(F.col("v"), f"$.{key}", spark_type)
        present = F.variant_get(F.col("v"), f"$.{key}", "variant").isNotNull()
        fill = F.lit(default).cast(spark_type)
        return F.when(valid, F.when(present, got).otherwise(fill))

    num_samples = F.when(valid, F.floor(F.coalesce(F.try_variant_get("v", "$.num_samples", "double"), F.lit(50000.0))))
    return checked.select(
        "run_id",
        valid.alias("valid"),
        "problems",
        num_samples.cast("long").alias("num_samples"),
        setting("max_epochs", "int").alias("max_epochs"),
        setting("batch_size", "int").alias("batch_size"),
        setting("learning_rate", "double").alias("learning_rate"),
        setting("ckpt_interval", "int").alias("ckpt_interval"),
        setting("ckpt_interval_batch", "int").alias("ckpt_interval_batch"),
        setting("load_model", "string").alias("load_model"),
    )


def dedupe_steps(step_log: DataFrame) -> DataFrame:
    """One row per (run_id, batch_time): distinct versions, the largest n and the mean of each metric.

    A single shuffle on (run_id, batch_time) serves both the distinct and the grouping.
    """
    distinct = step_log.repartition("run_id", "batch_time").distinct()
    grouped = distinct.groupBy("run_id", "batch_time").agg(
        F.count(F.lit(1)).cast("int").alias("versions"),
        F.max("n").alias("n"),
        *[F.avg(m).alias(m) for m in METRICS],
    )
    return grouped.select(
        "run_id",
        "batch_time",
        "n",
        "versions",
        *[F.when(F.col("n") > 0, F.col(m)).alias(m) for m in METRICS],
    )


def _steps_per_epoch() -> Column:
    """At least 1, so that a run with a negative number of samples has epochs of one step."""
    return F.greatest(F.floor(F.col("num_samples") / F.col("batch_size")) + 1, F.lit(1)).cast("long")


def numbered_history(step_log: DataFrame, train_runs: DataFrame) -> DataFrame:
    """Non-empty micro-batches of valid runs with step, epoch, batch, metrics and smoothed metrics."""
    settings = validate_settings(train_runs).where(F.col("valid"))
    steps = dedupe_steps(step_log).where(F.col("n") > 0).join(settings, "run_id")
    scanned = ordered_scan(
        steps,
        ["run_id"],
        ["batch_time"],
        rank="step",
        means={m: f"smooth_{m}" for m in METRICS},
        sample=step_log,
    )
    epoch = F.floor(F.col("step") / _steps_per_epoch())
    return scanned.select(
        "*",
        epoch.cast("int").alias("epoch"),
        (F.col("step") - epoch * _steps_per_epoch()).cast("int").alias("batch"),
    )


def checkpoint_tag() -> Column:
    """Tag saved at a step: ``epoch-E`` at an epoch end, else ``epoch-E-batch-B`` every ckpt_interval_batch."""
    epoch_end = (F.col("batch") == 0) & (F.col("epoch") % F.col("ckpt_interval") == 0)
    batch_tag = (
        F.col("ckpt_interval_batch").isNotNull()
        & (F.col("batch") > 0)
        & (F.col("batch") % F.col("ckpt_interval_batch") == 0)
    )
    return F.when(epoch_end, F.format_string("epoch-%d", F.col("epoch"))).when(
        batch_tag, F.format_string("epoch-%d-batch-%d", F.col("epoch"), F.col("batch"))
    )


def tagged_steps(history: DataFrame) -> DataFrame:
    return (
        history.select("run_id", "step", "epoch", "batch", checkpoint_tag().alias("tag"))
        .where(F.col("tag").isNotNull())
    )


def _field(name: str):
    return lambda x: x[name]


def history_series(history: DataFrame) -> DataFrame:
    """For each tagged step, the run's ten metric series over steps 1..step, in step order.

    Tags are expanded onto fixed-size step blocks and joined on (run_id, block), so a long run's history is
    matched block by block instead of in one task.
    """
    tags = tagged_steps(history).select("run_id", F.col("step").alias("tag_step"), "tag")
    wanted = tags.select(
        "run_id",
        "tag_step",
        "tag",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("tag_step") - 1) / HISTORY_BLOCK).cast("long"))).alias("block"),
    )
    series = [*METRICS, *[f"smooth_{m}" for m in METRICS]]
    rows = history.select(
        "run_id", "step", F.floor((F.col("step") - 1) / HISTORY_BLOCK).cast("long").alias("block"), *series
    )
    pairs = wanted.join(rows, ["run_id", "block"]).where(F.col("step") <= F.col("tag_step"))
    gathered = pairs.groupBy("run_id", "tag_step", "tag").agg(
        F.array_sort(F.collect_list(F.struct("step", *series))).alias("h")
    )
    return gathered.select(
        "run_id",
        F.col("tag_step").alias("step"),
        "tag",
        *[F.transform("h", _field(s)).alias(s) for s in series],
    )


def activity(step_log: DataFrame, train_runs: DataFrame) -> DataFrame:
    per_batch = step_log.groupBy("run_id", "batch_time").agg(
        F.count(F.lit(1)).alias("rows"), F.max("n").alias("max_n")
    )
    per_run = per_batch.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("micro_batches"),
        F.sum(F.when(F.col("max_n") == 0, 1).otherwise(0)).alias("empty"),
        F.sum(F.when(F.col("rows") > 1, 1).otherwise(0)).alias("replayed"),
        F.min("batch_time").alias("first_time"),
        F.max("batch_time").alias("last_time"),
    )
    runs = train_runs.where(F.col("split") == "train").select(
        "run_id", F.lower(F.regexp_replace("model_name", r"^\s+|\s+$", "")).alias("model")
    )
    zero = F.lit(0).cast("long")
    return runs.join(per_run, "run_id", "left").select(
        "run_id",
        "model",
        F.coalesce(F.col("micro_batches").cast("long"), zero).alias("micro_batches"),
        F.coalesce(F.col("empty").cast("long"), zero).alias("empty"),
        F.coalesce((F.col("micro_batches") - F.col("empty")).cast("long"), zero).alias("steps"),
        F.coalesce(F.col("replayed").cast("long"), zero).alias("replayed"),
        "first_time",
        "last_time",
    )


def epoch_summary(history: DataFrame) -> DataFrame:
    return history.groupBy("run_id", "epoch").agg(
        F.count(F.lit(1)).alias("steps"),
        F.sum("n").alias("samples"),
        F.avg("loss").alias("loss"),
        F.avg("accuracy").alias("accuracy"),
        F.max_by("smooth_accuracy", "step").alias("last_smooth_accuracy"),
    )


# Jobs over a dataset folder.


def _runs(spark, data_dir):
    return read_table(spark, data_dir, "train_runs")


def _log(spark, data_dir):
    return read_table(spark, data_dir, "step_log")


def run_config_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_settings(_runs(spark, data_dir))


def run_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity(_log(spark, data_dir), _runs(spark, data_dir))


def dedupe_step_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_steps(_log(spark, data_dir))


def step_epoch_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    h = numbered_history(_log(spark, data_dir), _runs(spark, data_dir))
    return h.select("run_id", "batch_time", "step", "epoch", "batch")


def checkpoint_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagged_steps(numbered_history(_log(spark, data_dir), _runs(spark, data_dir)))


def smoothed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    h = numbered_history(_log(spark, data_dir), _runs(spark, data_dir))
    return h.select("run_id", "step", "epoch", *METRICS, *[f"smooth_{m}" for m in METRICS])


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return epoch_summary(numbered_history(_log(spark, data_dir), _runs(spark, data_dir)))


def checkpoint_history_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_series(numbered_history(_log(spark, data_dir), _runs(spark, data_dir)))
