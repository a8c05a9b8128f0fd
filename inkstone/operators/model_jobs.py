"""Distributed scoring, feature maps, gradients and Adam for a model over a table of network inputs.

Weights are parameter-sized (548,263 values for the glyph network), so they are broadcast once per job. Images
stay on the executors: each task runs the model on Arrow batches of at most ``ROWS_PER_CALL`` images, and a
gradient job returns per-task *sums* that are added per weight chunk in a shuffle, so the driver receives one
gradient of 73 chunks no matter how many tasks ran.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkstone.functions.layout import CHUNK_SIZE
from inkstone.operators.network import GlyphCNN, Params, adam
from inkstone.operators.partitioning import spread
from inkstone.session import ship_package

# Images per NumPy call: bounds task memory (the second convolution's im2col is ~0.6 MB per image).
ROWS_PER_CALL = 32


def _arrow_frame(df: DataFrame) -> pd.DataFrame:
    """Collect a small (parameter-sized) result through Arrow, whatever the session's Arrow setting."""
    return df.toArrow().to_pandas()


def params_from_tensors(tensor_rows: DataFrame, model=None) -> Params:
    """Collect a per-tensor table (``tensor, shape, values``) into NumPy arrays on the driver (through Arrow)."""
    model = model or GlyphCNN()
    shapes = dict(model.tensors)
    out = {}
    for tensor, values in _arrow_frame(tensor_rows.select("tensor", "values")).itertuples(index=False):
        out[tensor] = np.asarray(values, dtype=np.float64).reshape(shapes[tensor])
    missing = set(shapes) - set(out)
    if missing:
        raise ValueError(f"missing tensors: {sorted(missing)}")
    return out


def params_from_chunks(chunks: DataFrame, model=None, value: str = "value") -> Params:
    """Collect a parameter table (``tensor, chunk, value``) into NumPy arrays, placing chunks by number."""
    return _placed(_arrow_frame(chunks.select("tensor", "chunk", value)), model)


def params_by_tag(chunks: DataFrame, model=None) -> dict[str, Params]:
    """Collect the parameter tables of several checkpoints (``tag, tensor, chunk, value``) in one job."""
    frame = _arrow_frame(chunks.select("tag", "tensor", "chunk", "value"))
    return {tag: _placed(rows.drop(columns="tag"), model) for tag, rows in frame.groupby("tag")}


def _placed(chunks: pd.DataFrame, model=None) -> Params:
    model = model or GlyphCNN()
    shapes = dict(model.tensors)
    flat = {name: np.zeros(int(np.prod(shape))) for name, shape in shapes.items()}
    seen = {name: 0 for name in shapes}
    for tensor, chunk, vec in chunks.itertuples(index=False):
        vec = np.asarray(vec, dtype=np.float64)
        flat[tensor][chunk * CHUNK_SIZE : chunk * CHUNK_SIZE + vec.size] = vec
        seen[tensor] += vec.size
    short = [name for name, shape in shapes.items() if seen[name] != int(np.prod(shape))]
    if short:
        raise ValueError(f"incomplete tensors: {short}")
    return {name: flat[name].reshape(shape) for name, shape in shapes.items()}


def params_to_chunks(spark: SparkSession, params: Params, model=None, extra: dict[str, Params] | None = None):
    """A parameter table ``tensor, shape, chunk, value`` (plus one array column per entry of ``extra``).

    Built through Arrow from NumPy slices, so a 548,263-weight state becomes a table without per-value Python
    objects.
    """
    model = model or GlyphCNN()
    extra = extra or {}
    names = ["value", *extra]
    cols: dict[str, list] = {"tensor": [], "shape": [], "chunk": [], **{k: [] for k in names}}
    for name, shape in model.tensors:
        flat = {"value": np.ascontiguousarray(params[name], dtype=np.float64).reshape(-1)}
        flat.update({k: np.ascontiguousarray(v[name], dtype=np.float64).reshape(-1) for k, v in extra.items()})
        for c in range(math.ceil(flat["value"].size / CHUNK_SIZE)):
            sl = slice(c * CHUNK_SIZE, (c + 1) * CHUNK_SIZE)
            cols["tensor"].append(name)
            cols["shape"].append(np.asarray(shape, dtype=np.int32))
            cols["chunk"].append(c)
            for k in names:
                cols[k].append(flat[k][sl])
    table = pa.table(
        {
            "tensor": pa.array(cols["tensor"], pa.string()),
            "shape": pa.array(cols["shape"], pa.list_(pa.int32())),
            "chunk": pa.array(cols["chunk"], pa.int32()),
            **{k: pa.array(cols[k], pa.list_(pa.float64())) for k in names},
        }
    )
    return spark.createDataFrame(table)


def init_parameter_table(spark: SparkSession, seed: int, model=None) -> DataFrame:
    """Fresh weights as a parameter table ``tensor, shape, chunk, value``, uniform in +-1/sqrt(fan_in).

    Each weight is drawn from a seeded 64-bit hash of (seed, tensor, index), so the table does not depend on
    partitioning; weights are generated and chunked by Spark.
    """
    model = model or GlyphCNN()
    parts = []
    previous = None
    for name, shape in model.tensors:
        size = int(np.prod(shape))
        fan_shape = shape if name.endswith(".weight") or previous is None else previous
        bound = 1.0 / math.sqrt(int(np.prod(fan_shape[1:])))
        if name.endswith(".weight"):
            previous = shape
        unit = F.xxhash64(F.lit(seed), F.lit(name), F.col("id")).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
        parts.append(
            spark.range(size).select(
                F.lit(name).alias("tensor"),
                F.array(*[F.lit(d) for d in shape]).alias("shape"),
                (F.col("id") / CHUNK_SIZE).cast("int").alias("chunk"),
                F.col("id").alias("idx"),
                ((unit * 2 - 1) * bound).alias("w"),
            )
        )
    cells = parts[0]
    for p in parts[1:]:
        cells = cells.unionByName(p)
    grouped = cells.groupBy("tensor", "chunk").agg(
        F.first("shape").alias("shape"), F.array_sort(F.collect_list(F.struct("idx", "w"))).alias("e")
    )
    return grouped.select("tensor", "shape", "chunk", F.transform("e", lambda x: x["w"]).alias("value"))


def _stack(series: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in series])


def _batches(pdf_iter):
    for pdf in pdf_iter:
        for start in range(0, len(pdf), ROWS_PER_CALL):
            yield pdf.iloc[start : start + ROWS_PER_CALL]


def score(df: DataFrame, params: Params | Broadcast, model=None, input_col: str = "values", label_col: str = "label") -> DataFrame:
    """Add ``logits`` (array<double>), ``prediction`` (first maximum) and ``loss`` (cross-entropy) to ``df``.

    A caller that scores many tables broadcasts the weights itself, once, and can release them at the end."""
    model = model or GlyphCNN()
    spark = df.sparkSession
    ship_package(spark)
    weights = params if isinstance(params, Broadcast) else spark.sparkContext.broadcast(params)
    out_schema = T.StructType(
        [f for f in df.schema.fields if f.name != input_col]
        + [
            T.StructField("logits", T.ArrayType(T.DoubleType())),
            T.StructField("prediction", T.IntegerType()),
            T.StructField("loss", T.DoubleType()),
        ]
    )
    keep = [f.name for f in df.schema.fields if f.name != input_col]
    df = spread(df)

    def run(it):
        from inkstone.operators.network import cross_entropy

        p = weights.value
        for pdf in _batches(it):
            x = _stack(pdf[input_col])
            logits = model.forward(p, x)
            out = pdf[keep].copy()
            out["logits"] = list(logits)
            out["prediction"] = logits.argmax(axis=1).astype(np.int32)
            labels = pdf[label_col].to_numpy()
            known = ~pd.isna(labels)
            loss = np.full(len(pdf), np.nan)
            if known.any():
                loss[known] = cross_entropy(logits[known], labels[known].astype(np.int64))
            out["loss"] = loss
            yield out

    return df.mapInPandas(run, out_schema)


def counts_by_checkpoint(df: DataFrame, weights: dict[str, Params], own: str | None = None, model=None) -> DataFrame:
    """``tag, label, prediction, n, loss_sum`` of samples ``values, label`` under several sets of weights, in one pass.

    Every sample is scored with all ``weights``, or only with those that its column ``own`` names. Tasks count as they
    go, so at most one cell per tag, label and prediction leaves a task.
    """
    model = model or GlyphCNN()
    spark = df.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(weights)

    def run(it):
        from inkstone.operators.network import cross_entropy

        cells: dict[tuple[str, int, int], list] = {}
        for pdf in _batches(it):
            x, labels = _stack(pdf["values"]), pdf["label"].to_numpy(dtype=np.int64)
            for tag, params in shared.value.items():
                chosen = np.flatnonzero(pdf[own] == tag) if own else np.arange(len(pdf))
                if not len(chosen):
                    continue
                logits = model.forward(params, x[chosen])
                losses = cross_entropy(logits, labels[chosen])
                for label, prediction, loss in zip(labels[chosen].tolist(), logits.argmax(axis=1).tolist(), losses.tolist()):
                    cell = cells.setdefault((tag, label, prediction), [0, 0.0])
                    cell[0] += 1
                    cell[1] += loss
        rows = [(*key, *cell) for key, cell in cells.items()]
        yield pd.DataFrame(rows, columns=["tag", "label", "prediction", "n", "loss_sum"])

    counted = spread(df.select("values", "label", *([own] if own else []))).mapInPandas(
        run, "tag string, label int, prediction int, n long, loss_sum double")
    return counted.groupBy("tag", "label", "prediction").agg(F.sum("n").alias("n"), F.sum("loss_sum").alias("loss_sum"))


def conv1_feature_maps(df: DataFrame, params: Params, keys: list[str], input_col: str = "values") -> DataFrame:
    """One row per sample and first-layer output channel: ``keys..., channel, map`` (before ReLU)."""
    spark = df.sparkSession
    ship_package(spark)
    weights = spark.sparkContext.broadcast(params)
    key_fields = [df.schema[k] for k in keys]
    schema = T.StructType(
        key_fields + [T.StructField("channel", T.IntegerType()), T.StructField("map", T.ArrayType(T.DoubleType()))]
    )

    def run(it):
        model = GlyphCNN()
        for pdf in _batches(it):
            maps = model.conv1_maps(weights.value, _stack(pdf[input_col]))
            b, c = maps.shape[:2]
            out = pdf[keys].loc[pdf.index.repeat(c)].reset_index(drop=True)
            out["channel"] = np.tile(np.arange(c, dtype=np.int32), b)
            out["map"] = list(maps.reshape(b * c, -1))
            yield out

    return spread(df.select(*keys, input_col)).mapInPandas(run, schema)


def block1_features(df: DataFrame, params: Params, keys: list[str], input_col: str = "values") -> DataFrame:
    """conv1, ReLU and 2 x 2 max-pool per sample: ``keys..., features`` in (channel, row, column) order."""
    spark = df.sparkSession
    ship_package(spark)
    weights = spark.sparkContext.broadcast(params)
    schema = T.StructType([df.schema[k] for k in keys] + [T.StructField("features", T.ArrayType(T.DoubleType()))])

    def run(it):
        model = GlyphCNN()
        for pdf in _batches(it):
            feats = model.block1(weights.value, _stack(pdf[input_col]))
            out = pdf[keys].copy()
            out["features"] = list(feats.reshape(len(pdf), -1))
            yield out

    return spread(df.select(*keys, input_col)).mapInPandas(run, schema)


PASS_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("tensor", T.StringType()),
        T.StructField("chunk", T.IntegerType()),
        T.StructField("vec", T.ArrayType(T.DoubleType())),
        T.StructField("n", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("loss_sum", T.DoubleType()),
    ]
)

def training_pass(df: DataFrame, params: Params | Broadcast, model=None, input_col: str = "values", label_col: str = "label"):
    """One pass over a batch: per-task gradient sums by weight chunk (``kind = 'g'``) and per-task class-count
    cells with loss sums (``kind = 'c'``), both computed from the weights given (before any update). A caller that
    broadcasts the weights itself can release them after the pass."""
    model = model or GlyphCNN()
    spark = df.sparkSession
    ship_package(spark)
    weights = params if isinstance(params, Broadcast) else spark.sparkContext.broadcast(params)
    tensors = list(model.tensors)

    def run(it):
        p = weights.value
        total = {name: np.zeros(shape) for name, shape in tensors}
        cells: dict[tuple[int, int], list] = {}
        n = 0
        for pdf in _batches(it):
            x = _stack(pdf[input_col])
            labels = pdf[label_col].to_numpy(dtype=np.int64)
            logits, losses, grads = model.loss_and_gradients(p, x, labels)
            for name in total:
                total[name] += grads[name]
            preds = logits.argmax(axis=1)
            for lab, pred, loss in zip(labels, preds, losses):
                cell = cells.setdefault((int(lab), int(pred)), [0, 0.0])
                cell[0] += 1
                cell[1] += float(loss)
            n += len(pdf)
        if n == 0:
            return
        rows = []
        for name, _ in tensors:
            flat = total[name].reshape(-1)
            for c in range(math.ceil(flat.size / CHUNK_SIZE)):
                rows.append(("g", name, c, flat[c * CHUNK_SIZE : (c + 1) * CHUNK_SIZE], n, None, None, None))
        for (lab, pred), (cnt, loss_sum) in cells.items():
            rows.append(("c", None, None, None, cnt, lab, pred, loss_sum))
        yield pd.DataFrame(rows, columns=[f.name for f in PASS_SCHEMA.fields])

    return df.select(input_col, label_col).mapInPandas(run, PASS_SCHEMA)


def reduce_pass(passed: DataFrame) -> DataFrame:
    """One shuffle for both outputs of a training pass, in the JVM: the mean gradient per weight chunk (``vec``,
    summed element-wise over tasks and divided by the batch size) and the batch's class cells."""
    grouped = passed.groupBy("kind", "tensor", "chunk", "label", "prediction").agg(
        F.collect_list("vec").alias("vecs"), F.sum("n").alias("n"), F.sum("loss_sum").alias("loss_sum")
    )
    first = F.element_at(F.col("vecs"), 1)
    summed = F.aggregate(
        F.slice(F.col("vecs"), 2, F.greatest(F.size("vecs") - 1, F.lit(0))),
        first,
        lambda acc, v: F.zip_with(acc, v, lambda a, b: a + b),
    )
    return grouped.select(
        "kind",
        "tensor",
        "chunk",
        F.when(F.col("kind") == "g", F.transform(summed, lambda x: x / F.col("n"))).alias("vec"),
        "n",
        "label",
        "prediction",
        "loss_sum",
    )


def reduce_gradients(passed: DataFrame) -> DataFrame:
    """Mean gradient per weight chunk: ``tensor, chunk, grad, n``."""
    reduced = reduce_pass(passed.where(F.col("kind") == "g"))
    return reduced.select("tensor", "chunk", F.col("vec").alias("grad"), "n")


def reduce_counts(passed: DataFrame) -> DataFrame:
    """Class-count cells ``label, prediction, n, loss_sum`` of the batch."""
    return (
        passed.where(F.col("kind") == "c")
        .groupBy("label", "prediction")
        .agg(F.sum("n").alias("n"), F.sum("loss_sum").alias("loss_sum"))
    )


def adam_table(params: DataFrame, grads: DataFrame, t: int, lr: float = 1e-3, beta1=0.9, beta2=0.999, eps=1e-8):
    """One Adam step on a parameter table ``tensor, shape, chunk, value, m, v`` joined to ``tensor, chunk, grad``.

    Both sides have one row per weight chunk (73 for the glyph network).
    """
    c1 = 1 - beta1**t
    c2 = 1 - beta2**t
    j = params.join(grads.select("tensor", "chunk", "grad"), ["tensor", "chunk"])
    z = F.arrays_zip(F.col("value").alias("w"), F.col("m").alias("m"), F.col("v").alias("v"), F.col("grad").alias("g"))
    moved = j.select("tensor", "shape", "chunk", z.alias("z"))

    def m_new(e):
        return F.lit(beta1) * e["m"] + F.lit(1 - beta1) * e["g"]

    def v_new(e):
        return F.lit(beta2) * e["v"] + F.lit(1 - beta2) * e["g"] * e["g"]

    def w_new(e):
        return e["w"] - F.lit(lr) * (m_new(e) / c1) / (F.sqrt(v_new(e) / c2) + F.lit(eps))

    return moved.select(
        "tensor",
        "shape",
        "chunk",
        F.transform("z", w_new).alias("value"),
        F.transform("z", m_new).alias("m"),
        F.transform("z", v_new).alias("v"),
    )


def metrics_from_cells(cells) -> dict:
    """Accuracy, mean loss, macro precision / recall and F1 from ``(label, prediction, n, loss_sum)`` cells.

    The same definitions as ``inkstone.operators.metrics``, applied on the driver to at most 39 x 39 cells.
    """
    n = sum(c[2] for c in cells)
    if n == 0:
        return {"n": 0, "accuracy": None, "loss": None, "precision": None, "recall": None, "f1": None}
    actual: dict[int, int] = {}
    predicted: dict[int, int] = {}
    correct: dict[int, int] = {}
    for lab, pred, cnt, _ in cells:
        actual[lab] = actual.get(lab, 0) + cnt
        predicted[pred] = predicted.get(pred, 0) + cnt
        if lab == pred:
            correct[lab] = correct.get(lab, 0) + cnt
    classes = set(actual) | set(predicted)
    prec = [correct.get(c, 0) / predicted[c] if predicted.get(c) else 0.0 for c in classes]
    rec = [correct.get(c, 0) / actual[c] if actual.get(c) else 0.0 for c in classes]
    p = sum(prec) / len(classes)
    r = sum(rec) / len(classes)
    return {
        "n": n,
        "accuracy": sum(correct.values()) / n,
        "loss": sum(c[3] for c in cells) / n,
        "precision": p,
        "recall": r,
        "f1": 2 * p * r / (p + r) if p + r > 0 else 0.0,
    }


def gradient_step(
    df: DataFrame, params: Params, model=None, input_col: str = "values", label_col: str = "label", spread: bool = True
):
    """Run one training pass and bring back only the mean gradient (parameter-sized) and the batch metrics.

    With ``spread`` the batch is first spread round-robin over the cluster's cores, since one feed line's samples
    arrive in a single task; a caller whose batches already span partitions passes ``spread=False``.
    """
    model = model or GlyphCNN()
    spark = df.sparkSession
    spread_df = df.select(input_col, label_col)
    if spread:
        spread_df = spread_df.repartition(spark.sparkContext.defaultParallelism)
    weights = spark.sparkContext.broadcast(params)
    rows = _arrow_frame(reduce_pass(training_pass(spread_df, weights, model, input_col, label_col)))
    weights.destroy()
    shapes = dict(model.tensors)
    flat = {name: np.zeros(int(np.prod(shape))) for name, shape in shapes.items()}
    found = []
    for kind, tensor, chunk, vec, n, label, prediction, loss_sum in rows[
        ["kind", "tensor", "chunk", "vec", "n", "label", "prediction", "loss_sum"]
    ].itertuples(index=False):
        if kind == "g":
            start = int(chunk) * CHUNK_SIZE
            vec = np.asarray(vec, dtype=np.float64)
            flat[tensor][start : start + vec.size] = vec
        else:
            found.append((int(label), int(prediction), int(n), float(loss_sum)))
    gradient = {name: flat[name].reshape(shape) for name, shape in shapes.items()}
    return gradient, metrics_from_cells(found)


def adam_numpy(params: Params, m: Params, v: Params, grads: Params, t: int, lr: float = 1e-3):
    out_w, out_m, out_v = {}, {}, {}
    for name in params:
        out_w[name], out_m[name], out_v[name] = adam(params[name], m[name], v[name], grads[name], t, lr)
    return out_w, out_m, out_v
