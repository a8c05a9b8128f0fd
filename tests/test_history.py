"""Run settings validation, step and epoch numbering and checkpoint tags on made-up runs."""

import datetime as dt

import pytest
from inkstone.plans import history


def settings_of(spark, text):
    df = spark.createDataFrame([(1, "glyph-cnn", "train", dt.datetime(2026, 3, 2), text)],
                               "run_id long, model_name string, split string, started_at timestamp, settings string")
    return history.validate_settings(df).first()


def test_defaults_fill_in(spark):
    r = settings_of(spark, '{"num_samples": 2000.0}')
    assert r["valid"] and r["problems"] == []
    assert (r["num_samples"], r["max_epochs"], r["batch_size"], r["learning_rate"]) == (2000, 10, 64, 0.001)
    assert (r["ckpt_interval"], r["ckpt_interval_batch"], r["load_model"]) == (1, 1000, None)


def test_explicit_null_interval_stays_null(spark):
    r = settings_of(spark, '{"ckpt_interval_batch": null, "load_model": "epoch-5"}')
    assert r["valid"] and r["ckpt_interval_batch"] is None and r["load_model"] == "epoch-5"


@pytest.mark.parametrize(
    "text,problems",
    [
        ('{"batch_size": "64"}', ["bad_type:batch_size"]),
        ('{"learning_rte": 0.01, "Batch_size": 3}', ["unknown_key:Batch_size", "unknown_key:learning_rte"]),
        ('{"batch_size": 0, "learning_rate": -1}', ["bad_type:batch_size", "bad_type:learning_rate"]),
        ('{"batch_size": 64.5}', ["bad_type:batch_size"]),
        ('{"verbose": 1}', ["bad_type:verbose"]),
        ('{"num_samples": 5', ["unparsable"]),
        ("[1, 2]", ["unparsable"]),
    ],
)
def test_problems(spark, text, problems):
    r = settings_of(spark, text)
    assert r["problems"] == problems and not r["valid"]
    assert r["num_samples"] is None and r["batch_size"] is None


def test_spark_numbering_matches_the_settings_rule(spark):
    t0 = dt.datetime(2026, 3, 2)
    log = [(1, t0 + dt.timedelta(seconds=4 * i), 0 if i == 2 else 5, 0.5, 1.0, 0.5, 0.5, 0.5) for i in range(8)]
    log.append(log[3])  # a replayed row
    step_log = spark.createDataFrame(
        log, "run_id long, batch_time timestamp, n long, accuracy double, loss double, precision double, recall double, f1 double"
    )
    runs = spark.createDataFrame([(1, "glyph-cnn", "train", t0, '{"num_samples": 10, "batch_size": 4, "ckpt_interval_batch": 2}')],
                                 "run_id long, model_name string, split string, started_at timestamp, settings string")
    h = history.numbered_history(step_log, runs)
    got = sorted((r["step"], r["epoch"], r["batch"]) for r in h.collect())
    assert got == [(1, 0, 1), (2, 0, 2), (3, 1, 0), (4, 1, 1), (5, 1, 2), (6, 2, 0), (7, 2, 1)]
    tags = sorted((r["step"], r["tag"]) for r in history.tagged_steps(h).collect())
    assert tags == [(2, "epoch-0-batch-2"), (3, "epoch-1"), (5, "epoch-1-batch-2"), (6, "epoch-2")]
    series = history.history_series(h).where("step = 5").first()
    assert len(series["accuracy"]) == 5 and series["smooth_loss"][-1] == pytest.approx(1.0)


def test_settings_that_are_no_single_object_or_too_large(spark):
    from inkstone.plans.history import validate_settings

    runs = spark.createDataFrame(
        [(1, "{} x"), (2, '{"batch_size": 3000000000}'), (3, '{"num_samples": 64.0}'), (4, "{}, {}"), (5, None)],
        "run_id long, settings string")
    got = {r.run_id: (r.valid, r.problems) for r in validate_settings(runs).collect()}
    assert got == {1: (False, ["unparsable"]), 2: (False, ["bad_type:batch_size"]), 3: (True, []),
                   4: (False, ["unparsable"]), 5: (False, ["unparsable"])}
