"""Each job with DuckDB SQL stating its result must return exactly the SQL's rows at sf0.01."""

import duckdb
import pytest

from inkstone.plans import checkpoints, evaluation, feed, glyphs, history, oracles
from inkstone.sources.tables import TABLES, table_path

JOBS = {
    "validate_score_log": evaluation.validate_score_log,
    "argmax_predictions": evaluation.argmax_predictions,
    "cross_entropy_loss": evaluation.cross_entropy_loss,
    "batch_metrics": evaluation.batch_metrics,
    "evaluation_scores_pooled": evaluation.evaluation_scores_pooled,
    "confusion_matrix": evaluation.confusion_matrix,
    "running_test_scores": evaluation.running_test_scores,
    "cumulative_confusion": evaluation.cumulative_confusion,
    "per_class_report": evaluation.per_class_report,
    "top_confusions": evaluation.top_confusions,
    "misclassified_samples": evaluation.misclassified_samples,
    "decode_label_symbols": evaluation.decode_label_symbols,
    "softmax_confidence": evaluation.softmax_confidence,
    "hardest_samples": evaluation.hardest_samples,
    "first_ten_per_predicted_class": evaluation.first_ten_per_predicted_class,
    "sample_sheet_captions": evaluation.sample_sheet_captions,
    "score_tag_audit": evaluation.score_tag_audit,
    "checkpoint_inventory": checkpoints.checkpoint_inventory,
    "checkpoint_tensor_stats": checkpoints.checkpoint_tensor_stats,
    "run_activity_summary": history.run_activity_summary,
    "run_config_validation": history.run_config_validation,
    "dedupe_step_log": history.dedupe_step_log,
    "step_epoch_numbering": history.step_epoch_numbering,
    "checkpoint_tags": history.checkpoint_tags,
    "smoothed_history": history.smoothed_history,
    "learning_curve": history.learning_curve,
    "encode_class_labels": glyphs.encode_class_labels,
    "unknown_class_audit": glyphs.unknown_class_audit,
    "duplicate_image_files": glyphs.duplicate_image_files,
    "ingest_feed_messages": feed.ingest_feed_messages,
    "feed_rejects": feed.feed_rejects,
    "feed_batch_sizes": feed.feed_batch_sizes,
}


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con


def test_every_sql_has_a_job():
    assert set(oracles.all_sql()) <= set(JOBS)
