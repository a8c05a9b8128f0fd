"""Small feed lines built by the tests, including every kind of bad line and sample (all made up)."""

from __future__ import annotations

import datetime as dt
import json

FEATURES = 1024


def sample(label=3, n=FEATURES, fill=0.5, label_first=False, with_label=True):
    feats = {f"feature{i}": fill for i in range(n)}
    if not with_label:
        return feats
    if label_first:
        return {"label": label, **feats}
    return {**feats, "label": label}


def line(*samples) -> str:
    return json.dumps({str(i): s for i, s in enumerate(samples)})


def rows():
    t0 = dt.datetime(2026, 3, 2, 0, 0, 0)
    good = line(sample(1), sample(2, fill=0.25), sample(14, fill=1.0))
    nan_line = line(sample(5), sample(6)).replace("0.5", "NaN", 1)
    return [
        (1, "train", t0, good),
        (1, "train", t0, good),  # a redelivered copy
        (2, "train", t0 + dt.timedelta(seconds=5), line(sample(7))),
        (3, "train", t0 + dt.timedelta(seconds=1), "{}"),
        (4, "test", t0 + dt.timedelta(seconds=2), good[: len(good) // 2]),
        (5, "test", t0 + dt.timedelta(seconds=3), line(sample(8, n=1023), sample(9, with_label=False))),
        (6, "test", t0 + dt.timedelta(seconds=9), line(sample(10, label_first=True), sample(39), sample(-1))),
        (7, "train", t0 + dt.timedelta(seconds=11), nan_line),
        (8, "train", t0 + dt.timedelta(seconds=12), good),  # the same value resent under a new id
    ]


SCHEMA = "msg_id long, feed string, sent_at timestamp, value string"
