"""Batch scoring of recent-form tensors with a convolution + attention network.

Architecture (per 15-step, 5-channel tensor): 1-D convolution (32 filters,
width 3, same padding, ReLU) -> two-head self-attention (key size 32, no
mask) -> residual add -> layer norm (epsilon 1e-6) -> mean over steps ->
dense 16 with ReLU -> dense 1 with sigmoid. Dropout is off when scoring.

Weights are trained elsewhere: a table holds those of each league, and an ``.npz``
file with the names in :data:`WEIGHT_SHAPES` those of a single network. :func:`seeded_weights` makes placeholder weights of
the right shapes; they exercise the arithmetic, not predictive skill.

Scoring runs in Arrow batches on the executors (``predict_batch_udf``); the
forward pass is vectorised NumPy over the whole batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STEPS, CHANNELS, FILTERS, HEADS, KEY_DIM, DENSE = 15, 5, 32, 2, 32, 16
LAYER_NORM_EPS = 1e-6

WEIGHT_SHAPES = {
    "conv_kernel": (3, CHANNELS, FILTERS),
    "conv_bias": (FILTERS,),
    "query_kernel": (FILTERS, HEADS, KEY_DIM),
    "query_bias": (HEADS, KEY_DIM),
    "key_kernel": (FILTERS, HEADS, KEY_DIM),
    "key_bias": (HEADS, KEY_DIM),
    "value_kernel": (FILTERS, HEADS, KEY_DIM),
    "value_bias": (HEADS, KEY_DIM),
    "output_kernel": (HEADS, KEY_DIM, FILTERS),
    "output_bias": (FILTERS,),
    "norm_gamma": (FILTERS,),
    "norm_beta": (FILTERS,),
    "dense_kernel": (FILTERS, DENSE),
    "dense_bias": (DENSE,),
    "out_kernel": (DENSE, 1),
    "out_bias": (1,),
}

#: The columns of the ``network_weights`` table, which holds a trained network for each league.
WEIGHT_COLUMNS = dict(
    zip(
        WEIGHT_SHAPES,
        "ConvKernel ConvBias QueryKernel QueryBias KeyKernel KeyBias ValueKernel ValueBias OutputKernel OutputBias "
        "NormGamma NormBeta DenseKernel DenseBias FinalKernel FinalBias".split(),
    )
)


def seeded_weights(seed: int = 42) -> dict[str, np.ndarray]:
    """Glorot-uniform kernels, zero biases, unit layer-norm gain."""
    rng = np.random.default_rng(seed)
    weights = {}
    for name, shape in WEIGHT_SHAPES.items():
        if name == "norm_gamma":
            weights[name] = np.ones(shape)
        elif name.endswith("bias") or name == "norm_beta":
            weights[name] = np.zeros(shape)
        else:
            fan_in = int(np.prod(shape[:-1])) if len(shape) > 1 else shape[0]
            fan_out = shape[-1]
            limit = np.sqrt(6.0 / (fan_in + fan_out))
            weights[name] = rng.uniform(-limit, limit, size=shape)
    return weights


def load_weights(path: str) -> dict[str, np.ndarray]:
    with np.load(path) as data:
        weights = {k: np.asarray(data[k], dtype=np.float64) for k in WEIGHT_SHAPES}
    for name, shape in WEIGHT_SHAPES.items():
        if weights[name].shape != shape:
            raise ValueError(f"weight {name} has shape {weights[name].shape}, expected {shape}")
    return weights


def _make_forward():
    """Build the forward pass as a local function.

    A local function travels to the executors by value inside the scoring
    closure, so executors need NumPy but not an installed copy of this package.
    """
    key_dim, eps = KEY_DIM, LAYER_NORM_EPS

    def forward(x: np.ndarray, w: dict[str, np.ndarray]) -> np.ndarray:
        """P(win) for a batch of tensors shaped (n, 15, 5)."""
        n, steps, _ = x.shape
        padded = np.pad(x, ((0, 0), (1, 1), (0, 0)))
        h = sum(padded[:, k : k + steps, :] @ w["conv_kernel"][k] for k in range(3)) + w["conv_bias"]
        h = np.maximum(h, 0.0)
        q = np.einsum("ntd,dhk->nthk", h, w["query_kernel"]) + w["query_bias"]
        k = np.einsum("ntd,dhk->nthk", h, w["key_kernel"]) + w["key_bias"]
        v = np.einsum("ntd,dhk->nthk", h, w["value_kernel"]) + w["value_bias"]
        scores = np.einsum("nthk,nshk->nhts", q, k) / np.sqrt(key_dim)
        scores = scores - scores.max(axis=-1, keepdims=True)
        attn = np.exp(scores)
        attn = attn / attn.sum(axis=-1, keepdims=True)
        mixed = np.einsum("nhts,nshk->nthk", attn, v)
        att_out = np.einsum("nthk,hkd->ntd", mixed, w["output_kernel"]) + w["output_bias"]
        y = h + att_out
        mean = y.mean(axis=-1, keepdims=True)
        var = y.var(axis=-1, keepdims=True)
        y = (y - mean) / np.sqrt(var + eps) * w["norm_gamma"] + w["norm_beta"]
        pooled = y.mean(axis=1)
        dense = np.maximum(pooled @ w["dense_kernel"] + w["dense_bias"], 0.0)
        logit = (dense @ w["out_kernel"] + w["out_bias"])[:, 0]
        return 1.0 / (1.0 + np.exp(-logit))

    return forward


forward = _make_forward()


def attention_scorer(weights: dict[str, np.ndarray], batch_size: int = 1024):
    """A column function: flattened 75-value tensor -> P(win), scored per Arrow batch."""

    fwd = _make_forward()
    shape = (STEPS, CHANNELS)

    def make_predict_fn():
        w = {k: np.asarray(v, dtype=np.float64) for k, v in weights.items()}

        def predict(batch: np.ndarray) -> np.ndarray:
            return fwd(batch.reshape(-1, *shape).astype(np.float64), w)

        return predict

    return predict_batch_udf(
        make_predict_fn,
        return_type=T.DoubleType(),
        batch_size=batch_size,
        input_tensor_shapes=[[STEPS * CHANNELS]],
    )


def flat_tensor(tensor: Column, fill: float = 0.0) -> Column:
    """Steps oldest first, channels in order, nulls replaced by ``fill`` (the scaled mean)."""
    return F.flatten(F.transform(tensor, lambda s: F.transform(s, lambda v: F.coalesce(v, F.lit(fill)))))


def score_by_league(tensors: DataFrame, weights: DataFrame, keys: list[str], batch_rows: int = 4096) -> DataFrame:
    """``keys`` and ``p``, each row scored with its league's network; null for leagues without one.

    ``tensors`` has ``league_id``, and ``weights`` is the ``network_weights`` table. A league's rows are
    scored in batches of about ``batch_rows``, each of which gets the weights once, so no task holds a league.
    """
    fwd, shapes, columns, shape = _make_forward(), WEIGHT_SHAPES, WEIGHT_COLUMNS, (STEPS, CHANNELS)

    def scored(rows: pa.Table, networks: pa.Table) -> pa.Table:
        p = pa.nulls(rows.num_rows, pa.float64())
        if rows.num_rows and networks.num_rows:
            w = {k: np.array(networks[columns[k]][0].as_py(), dtype=np.float64).reshape(shapes[k]) for k in shapes}
            x = np.array(rows["flat"].to_pylist(), dtype=np.float64)
            p = pa.array(fwd(x.reshape(-1, *shape), w), pa.float64())
        return rows.select(keys).append_column("p", p)

    sizes = tensors.groupBy(F.col("league_id").alias("_league")).agg(F.ceil(F.count(F.lit(1)) / batch_rows).alias("_batches"))
    batch = F.pmod(F.xxhash64(*keys), F.col("_batches")).alias("_batch")
    flat = tensors.join(sizes, tensors["league_id"].eqNullSafe(sizes["_league"])).select(
        *dict.fromkeys(["league_id", *keys]), flat_tensor(F.col("tensor")).alias("flat"), batch
    )
    networks = weights.join(sizes, F.col("LeagueID") == F.col("_league")).select(
        "_league", F.explode(F.sequence(F.lit(0), F.col("_batches") - 1)).alias("_of"), *WEIGHT_COLUMNS.values()
    )
    schema = T.StructType([*flat.select(*keys).schema.fields, T.StructField("p", T.DoubleType())])
    return flat.groupBy("league_id", "_batch").cogroup(networks.groupBy("_league", "_of")).applyInArrow(scored, schema)
