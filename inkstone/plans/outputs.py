"""Jobs that write their results and side tables (samples, quarantines, reports, snapshots) under a folder.

Each reads its input once, keeps the parsed or decoded rows for the several tables written from them, and
writes Parquet (or text) with overwrite, so a re-run replaces its own output.
"""

from __future__ import annotations

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.functions.pixels import denormalize_bytes, sample_udf
from inkstone.functions.png_write import encode_gray_png
from inkstone.operators.partitioning import spread
from inkstone.plans import feed, glyphs, history
from inkstone.sources.image_folder import list_tree, read_contents, read_image_folder
from inkstone.sources.tables import read_table


def write_feed_ingestion(lines: DataFrame, out: str) -> None:
    """``out/samples`` (valid samples) and ``out/quarantine`` (rejected lines and samples with a reason)."""
    parsed = feed.parse_feed(lines).persist(StorageLevel.MEMORY_AND_DISK)
    parsed.where(F.col("reason").isNull()).drop("reason").dropDuplicates(["msg_id", "position"]).write.mode(
        "overwrite"
    ).parquet(f"{out}/samples")
    parsed.where(F.col("reason").isNotNull()).select("msg_id", "position", "reason").dropDuplicates(
        ["msg_id", "position"]
    ).write.mode("overwrite").parquet(f"{out}/quarantine")
    parsed.unpersist()


def write_folder_ingestion(files: DataFrame, out: str, size: int = glyphs.IMAGE_SIZE) -> None:
    """``out/samples`` (32 x 32 gray in [0, 1]), ``out/quarantine`` (undecodable files) and
    ``out/unknown_folders`` (folders that are not classes)."""
    glyphs.unknown_folders(files).write.mode("overwrite").parquet(f"{out}/unknown_folders")
    write_samples(files, out, size)


def write_samples(files: DataFrame, out: str, size: int = glyphs.IMAGE_SIZE) -> None:
    """``out/samples`` and ``out/quarantine`` of the files in known class folders."""
    known = spread(glyphs.labelled_files(files.select("path", "content")))
    sampled = known.select("path", "split", "folder", "label", sample_udf(size)(F.col("content")).alias("s")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    sampled.where(F.col("s.error").isNotNull()).select("path", F.col("s.error").alias("error")).write.mode("overwrite").parquet(
        f"{out}/quarantine"
    )
    sampled.where(F.col("s.error").isNull()).select("path", "split", "folder", "label", F.col("s.pixels").alias("pixels")).write.mode(
        "overwrite"
    ).parquet(f"{out}/samples")
    sampled.unpersist()


def ingest_image_directory(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The samples of a real folder of images, written with the other tables of :func:`write_folder_ingestion`.

    The folder is listed once; files in folders that are no classes are counted but never opened.
    """
    listing = list_tree(spark, folder)
    glyphs.unknown_folders(listing).write.mode("overwrite").parquet(f"{out}/unknown_folders")
    known = glyphs.labelled_files(listing).select(*listing.columns)
    write_samples(read_contents(known, folder), out)
    return spark.read.parquet(f"{out}/samples")


def write_shape_check(files: DataFrame, out: str) -> None:
    """``out/valid`` (images the normaliser takes) and ``out/rejects`` (other channel counts, with a reason)."""
    checked = glyphs.shape_check(glyphs.decoded_images(files.select("path", "content"))).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    checked.where(F.col("valid")).drop("valid", "reason").write.mode("overwrite").parquet(f"{out}/valid")
    checked.where(~F.col("valid")).select("path", "height", "width", "channels", "reason").write.mode(
        "overwrite"
    ).parquet(f"{out}/rejects")
    checked.unpersist()


def write_rebatched(samples: DataFrame, out: str, seed: int, batch_size: int = 64) -> None:
    """The shuffled batch table in batch order, so that a filter on ``batch_id`` reads few files and row groups."""
    batches = feed.rebatch(samples, seed, batch_size)
    batches.repartitionByRange("batch_id", "slot").sortWithinPartitions("batch_id", "slot").write.mode("overwrite").parquet(out)


def write_history_snapshots(series: DataFrame, train_runs: DataFrame, out: str) -> None:
    """Each tagged snapshot of the ten metric series under ``out/model=<name>/tag=<tag>/``."""
    names = train_runs.select(
        "run_id", F.lower(F.regexp_replace("model_name", r"^\s+|\s+$", "")).alias("model")
    )
    series.join(names, "run_id").write.mode("overwrite").partitionBy("model", "tag").parquet(out)


def write_contact_sheets(sheets: DataFrame, out: str) -> None:
    """One 8-bit gray PNG per (msg_id, prediction); network inputs are mapped back with x * 0.5 + 0.5."""
    eight_bit = denormalize_bytes(F.col("pixels"), mean=0.5, std=0.5)
    sheets.select(
        "msg_id",
        "prediction",
        "tiles",
        "height",
        "width",
        F.format_string("sheet_%d_%d.png", "msg_id", "prediction").alias("file_name"),
        encode_gray_png(eight_bit, F.col("height"), F.col("width")).alias("png"),
    ).write.mode("overwrite").parquet(out)


def write_files(files: DataFrame, folder: str) -> int:
    """One file per row of ``file_name, content`` in ``folder``, written by the tasks; returns their number.

    A file appears under its name only once it is whole, and a task that runs again writes the same files. The
    folder must be on storage that all executors share and pyarrow can open (a mounted path, HDFS, S3, GCS).
    """

    def run(batches):
        storage, root = FileSystem.from_uri(folder)
        storage.create_dir(root, recursive=True)
        attempt = TaskContext.get().taskAttemptId()
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with storage.open_output_stream(f"{root}/.{name}.{attempt}") as stream:
                    stream.write(content)
                storage.move(f"{root}/.{name}.{attempt}", f"{root}/{name}")
            yield pa.RecordBatch.from_pydict({"files": pa.array([batch.num_rows], pa.int64())})

    written = files.select("file_name", "content").mapInArrow(run, "files long")
    return written.agg(F.sum("files")).first()[0] or 0


def write_training_images(images: DataFrame, folder: str) -> int:
    """One 8-bit gray PNG file per sample, named ``train_image_<msg_id>_<position>.png``."""
    name = F.format_string("train_image_%d_%d.png", "msg_id", "position")
    png = encode_gray_png(F.col("bytes"), F.col("height"), F.col("width"))
    return write_files(images.select(name.alias("file_name"), png.alias("content")), folder)


def write_decoded(files: DataFrame, out: str) -> None:
    """``out/images`` (decoded pixels) and ``out/quarantine`` (undecodable files with their path and error)."""
    decoded = glyphs.decode_files(files.select("path", "content")).persist(StorageLevel.MEMORY_AND_DISK)
    decoded.where(F.col("error").isNull()).drop("error").write.mode("overwrite").parquet(f"{out}/images")
    decoded.where(F.col("error").isNotNull()).select("path", "error").write.mode("overwrite").parquet(f"{out}/quarantine")
    decoded.unpersist()


def write_score_check(score_log: DataFrame, out: str) -> None:
    """``out/usable`` (scored rows) and ``out/quarantine`` (rejected rows with their reason)."""
    from inkstone.plans import evaluation

    scored = evaluation.scored_samples(score_log).persist(StorageLevel.MEMORY_AND_DISK)
    scored.where(F.col("usable")).drop("usable", "reason").write.mode("overwrite").parquet(f"{out}/usable")
    scored.where(~F.col("usable")).select("score_id", "run_id", "micro_batch", "reason").write.mode(
        "overwrite"
    ).parquet(f"{out}/quarantine")
    scored.unpersist()


# Runs over a dataset folder.


def ingest_feed(spark: SparkSession, data_dir: str, out: str) -> None:
    write_feed_ingestion(read_table(spark, data_dir, "feed_messages"), out)


def ingest_folder(spark: SparkSession, data_dir: str, out: str) -> None:
    write_folder_ingestion(read_table(spark, data_dir, "glyph_files"), out)


def check_shapes(spark: SparkSession, data_dir: str, out: str) -> None:
    write_shape_check(read_table(spark, data_dir, "glyph_files"), out)


def publish_feed(spark: SparkSession, data_dir: str, out: str, split: str = "train") -> None:
    """Feed lines of one split as text, one line per batch in order, plus the unknown-folder report."""
    files = read_table(spark, data_dir, "glyph_files")
    glyphs.unknown_folders(files).write.mode("overwrite").parquet(f"{out}/unknown_folders")
    samples = glyphs.glyph_samples(files, split=split)
    glyphs.write_feed_lines(glyphs.feed_batches(samples, files=files), f"{out}/lines")


def snapshot_histories(spark: SparkSession, data_dir: str, out: str) -> None:
    runs = read_table(spark, data_dir, "train_runs")
    series = history.history_series(history.numbered_history(read_table(spark, data_dir, "step_log"), runs))
    write_history_snapshots(series, runs, out)


def import_images(spark: SparkSession, folder: str, out: str) -> None:
    """The table ``out/glyph_files.parquet`` of an image folder, so that each file is opened once for all later jobs."""
    read_image_folder(spark, folder).write.mode("overwrite").parquet(f"{out}/glyph_files.parquet")


def export_images(spark: SparkSession, data_dir: str, out: str) -> None:
    lines = read_table(spark, data_dir, "feed_messages").where(F.col("feed") == "train")
    write_training_images(feed.training_images(feed.valid_samples(lines)), out)


def evaluation_reports(spark: SparkSession, data_dir: str, out: str) -> None:
    """Latest confusion matrix per run and the five-line score report per run."""
    from inkstone.plans import evaluation

    scores = read_table(spark, data_dir, "score_log")
    evaluation.write_latest_confusion(evaluation.run_confusion(scores), f"{out}/confusion")
    evaluation.write_score_reports(evaluation.running_scores(evaluation.per_batch_metrics(scores)), f"{out}/reports")


def contact_sheet_images(spark: SparkSession, data_dir: str, out: str) -> None:
    from inkstone.plans import model

    write_contact_sheets(model.contact_sheets_per_class(spark, data_dir), out)


def decode_images(spark: SparkSession, data_dir: str, out: str) -> None:
    write_decoded(read_table(spark, data_dir, "glyph_files"), out)


def check_scores(spark: SparkSession, data_dir: str, out: str) -> None:
    write_score_check(read_table(spark, data_dir, "score_log"), out)


def rebatch_samples(spark: SparkSession, data_dir: str, out: str) -> None:
    lines = read_table(spark, data_dir, "feed_messages").where(F.col("feed") == "train")
    write_rebatched(feed.valid_samples(lines), out, feed.SHUFFLE_SEED)


def train_step(spark: SparkSession, data_dir: str, out: str) -> None:
    """``out/parameters`` (weights and moments after one step) and ``out/metrics`` (of the batch before it)."""
    from inkstone.plans import model

    metrics = model.train_one_step_result(spark, data_dir, f"{out}/parameters")
    metrics.write.mode("overwrite").parquet(f"{out}/metrics")


WRITERS = {
    "import_images": import_images,
    "ingest_feed": ingest_feed,
    "ingest_folder": ingest_folder,
    "check_shapes": check_shapes,
    "publish_feed": publish_feed,
    "snapshot_histories": snapshot_histories,
    "export_images": export_images,
    "evaluation_reports": evaluation_reports,
    "contact_sheets": contact_sheet_images,
    "decode_images": decode_images,
    "check_scores": check_scores,
    "rebatch_samples": rebatch_samples,
    "train_step": train_step,
}
