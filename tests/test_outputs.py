"""Writing jobs: every table they promise is written and holds what the matching query returns."""

import tempfile

from pyspark.sql import functions as F

from inkstone.plans import evaluation, feed, outputs


def fresh() -> str:
    return tempfile.mkdtemp(prefix="inkstone-out-", dir="/tmp")


def test_feed_ingestion_tables(spark, sf001):
    out = fresh()
    outputs.ingest_feed(spark, sf001, out)
    lines = spark.read.parquet(f"{sf001}/feed_messages.parquet")
    assert spark.read.parquet(f"{out}/samples").count() == feed.valid_samples(lines).count()
    assert spark.read.parquet(f"{out}/quarantine").count() == feed.rejects(lines).count()


def test_folder_ingestion_tables(spark, odd_dir):
    out = fresh()
    outputs.ingest_folder(spark, odd_dir, out)
    samples = spark.read.parquet(f"{out}/samples")
    assert samples.count() > 0 and samples.where(F.size("pixels") != 1024).count() == 0
    unknown = {r["folder"] for r in spark.read.parquet(f"{out}/unknown_folders").collect()}
    from inkstone.functions.classes import SYMBOLS

    assert "misc" in unknown and not unknown & set(SYMBOLS) and "0" not in unknown
    assert spark.read.parquet(f"{out}/quarantine").count() > 0


def test_reports_and_latest_matrix(spark, sf001):
    out = fresh()
    outputs.evaluation_reports(spark, sf001, out)
    matrix = spark.read.parquet(f"{out}/confusion")
    scores = spark.read.parquet(f"{sf001}/score_log.parquet")
    assert matrix.agg(F.sum("n")).first()[0] == evaluation.usable_samples(scores).count()
    report = spark.read.text(f"{out}/reports").collect()
    assert [r["value"].split(":")[0] for r in report[:5]] == [
        "Test Accuracy", "Test Loss", "Test Precision", "Test Recall", "Test F1 Score"
    ]


def test_feed_lines_and_snapshots(spark, sf001):
    out = fresh()
    outputs.publish_feed(spark, sf001, out)
    lines = spark.read.text(f"{out}/lines")
    assert lines.count() > 0 and lines.where(~F.col("value").startswith('{"0":{')).count() == 0
    snap = fresh()
    outputs.snapshot_histories(spark, sf001, snap)
    assert spark.read.parquet(snap).select("model", "tag").distinct().count() >= 1


def test_decoded_images_and_checked_scores(spark, odd_dir):
    out = fresh()
    outputs.decode_images(spark, odd_dir, out)
    images, bad = spark.read.parquet(f"{out}/images"), spark.read.parquet(f"{out}/quarantine")
    assert images.count() + bad.count() == spark.read.parquet(f"{odd_dir}/glyph_files.parquet").count()
    assert bad.count() > 0 and bad.where("error is null").count() == 0
    out = fresh()
    outputs.check_scores(spark, odd_dir, out)
    usable, bad = spark.read.parquet(f"{out}/usable"), spark.read.parquet(f"{out}/quarantine")
    checked = evaluation.validate_score_log(spark, odd_dir)
    assert (usable.count(), bad.count()) == (checked.where("usable").count(), checked.where("not usable").count())
    assert bad.where("reason is null").count() == 0


def test_rebatched_samples_and_training_step(spark, sf001):
    out = fresh()
    outputs.rebatch_samples(spark, sf001, out)
    assert spark.read.parquet(out).exceptAll(feed.shuffle_rebatch_samples(spark, sf001)).count() == 0
    out = fresh()
    outputs.train_step(spark, sf001, out)
    parameters = spark.read.parquet(f"{out}/parameters")
    assert parameters.select(F.sum(F.size("value"))).first()[0] == 548_263
    assert parameters.where(F.exists("m", lambda m: m != 0)).count() > 0
    assert spark.read.parquet(f"{out}/metrics").count() == 1
