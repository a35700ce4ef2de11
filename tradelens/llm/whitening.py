"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

With X the centred rows, each step takes a right vector v to the left vector Xv, and that back to
X'(Xv). Both products are sums over rows, so one pass over the table does a step. Left vectors are as
long as the table and are never stored: each is X times a short vector, which is enough to
orthogonalise it against all earlier ones. Right vectors are orthogonalised in full as well. The
singular vectors of the small bidiagonal matrix, seen in the basis of the right vectors, are the
principal components, and its singular values give their deviations.

Vectors are whole numbers (fixed point), so the mean and all distances to it are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import keep, read

COMPONENTS = 32
SCALE = 64
OFFSET = 1_000_000
ROUNDING = 1e-13


class Whitening(NamedTuple):
    """The fitted rows, their number, the components (one in each row), and the variance each explains."""

    blocks: DataFrame
    n: int
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def fixed_point(vector, scale: int = SCALE, offset: int = OFFSET):
    """An array of numbers as whole numbers; NULL if it is NULL or has a NULL or non-finite entry."""
    good = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(good, F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long") + offset))


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray]]:
    for batch in batches:
        for k, block in enumerate(batch.column("block")):
            yield batch, k, np.frombuffer(block.as_buffer(), "<f8").reshape(-1, width)


def _summed(blocks: DataFrame, size: int, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of part(block), an array of `size` numbers."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for _, _, rows in _matrices(batches, width):
            total += part(rows)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["i", "part"])

    out = np.zeros(size)
    for r in blocks.select("block").mapInArrow(scan, "i bigint, part double").groupBy("i").agg(F.sum("part").alias("total")).collect():
        out[r["i"]] = r["total"]
    return out


def centred_blocks(vectors: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, int, int]:
    """Rows less their mean, packed into blocks of doubles; the number of rows; and their width.

    Rows whose vector is NULL or empty take no part, nor do those of another than the most frequent length.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("x")).where(F.size("x") > 0)
    size = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if size is None:
        return rows, 0, 0
    width, n = size["width"], size["count"]
    rows = rows.where(F.size("x") == width)
    sums = np.zeros(width, np.int64)
    for r in rows.select(F.posexplode("x").alias("i", "c")).groupBy("i").agg(F.sum("c").alias("total")).collect():
        sums[r["i"]] = r["total"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            apart = n * x - sums
            squares = (apart.astype(float) ** 2).sum(axis=1)
            exact = (apart * apart).sum(axis=1)
            distance = pa.array(exact, mask=squares > 2.0 ** 62.99)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), column) for column in (batch.column("id"), distance)]
                + [pa.array([(apart / n).astype("<f8").tobytes()], pa.binary()), pa.array([squares.sum() / n / n])],
                ["ids", "deviations", "block", "squares"])

    kind = vectors.schema[id_col].dataType.simpleString()
    return keep(rows.mapInArrow(pack, f"ids array<{kind}>, deviations array<bigint>, block binary, squares double"), "centred"), n, width


def bidiagonalise(product: Callable[[np.ndarray], tuple[np.ndarray, float]], width: int, wanted: int,
                  total: float) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of X, and their right vectors in rows.

    product(w) gives X'Xw and |Xw|²; `total` is the sum of all squared singular values. The steps end
    when the wanted values stand still and what is left of the total is too small to hide a larger one,
    at the latest after `width` steps.
    """
    rng = np.random.default_rng(0)
    right, short, back = np.zeros((0, width)), np.zeros((0, width)), np.zeros((0, width))
    diagonal, above = [], []
    tiny = ROUNDING * np.sqrt(total)

    def fresh(vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - right.T @ (right @ vector)
        return vector

    v = rng.standard_normal(width)
    v /= np.linalg.norm(v)
    for step in range(1, width + 1):
        right = np.vstack([right, v])
        w = v
        for _ in range(2):  # back @ w are the products of the left vector Xw with all earlier ones
            w = w - short.T @ (back @ w)
        z, square = product(w)
        size = np.sqrt(max(square, 0.0))
        w, z, size = (w / size, z / size, size) if size > tiny else (np.zeros(width), np.zeros(width), 0.0)
        short, back = np.vstack([short, w]), np.vstack([back, z])
        diagonal.append(size)
        left, values, mixed = np.linalg.svd(np.diag(diagonal) + np.diag(above, 1))
        v = fresh(z)
        rest = np.linalg.norm(v)
        if rest <= tiny:  # all that this start can reach is found; go on from another one
            rest, v = 0.0, fresh(rng.standard_normal(width)) if step < width else v
        above.append(rest)
        if step >= wanted and (rest * np.abs(left[-1, :wanted]) <= tiny).all() and total - (values ** 2).sum() < values[wanted - 1] ** 2:
            break
        v = v / (np.linalg.norm(v) or 1.0)
    return values[:wanted], mixed[:wanted] @ right


def fit(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "x", components: int = COMPONENTS) -> Whitening:
    """Principal components of whole-number vectors, by falling variance.

    Directions without variance have no deviation to divide by, so they are no components: a table of
    equal vectors, of one row or of none has no component at all.
    """
    blocks, n, width = centred_blocks(vectors, id_col, vector_col)
    total = blocks.agg(F.sum("squares")).first()[0] if n else 0.0
    if not total:
        return Whitening(blocks, n, np.zeros((0, width)), np.zeros(0), np.zeros(0))

    def product(w: np.ndarray) -> tuple[np.ndarray, float]:
        def part(rows: np.ndarray) -> np.ndarray:
            left = rows @ w
            return np.append(left @ rows, left @ left)
        found = _summed(blocks, width + 1, width, part)
        return found[:-1], found[-1]

    values, found = bidiagonalise(product, width, min(components, width), total)
    real = values > 1e-10 * values[0]
    return Whitening(blocks, n, found[real], values[real] ** 2 / n, values[real] ** 2 / total)


def _factors(model: Whitening) -> np.ndarray:
    return (model.components / np.sqrt(model.variances)[:, None]).T


def identity_error(model: Whitening) -> float:
    """The largest absolute entry of the covariance of the whitened rows, less the identity."""
    factors, k = _factors(model), len(model.components)

    def part(rows: np.ndarray) -> np.ndarray:
        white = rows @ factors
        return (white.T @ white).ravel()

    return float(np.abs(_summed(model.blocks, k * k, factors.shape[0], part).reshape(k, k) / model.n - np.eye(k)).max())


def transform(model: Whitening, id_col: str = "vec_id") -> DataFrame:
    """(id, component, deviation, whitened, explained): each fitted row along each component.

    `deviation` is the exact squared distance from the mean, times the squared number of rows; NULL
    where that is beyond 64 bits.
    """
    spark, (width, k) = model.blocks.sparkSession, _factors(model).shape
    kind = model.blocks.schema["ids"].dataType.elementType.simpleString() if "ids" in model.blocks.columns else model.blocks.schema["id"].dataType.simpleString()
    schema = f"{id_col} {kind}, component int, deviation bigint, whitened double, explained double"
    if not k:
        return spark.createDataFrame([], schema)
    factors, explained = _factors(model), model.explained

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, at, rows in _matrices(batches, width):
            each = pa.array(np.repeat(np.arange(len(rows)), k))
            yield pa.RecordBatch.from_arrays(
                [batch.column("ids")[at].values.take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                 batch.column("deviations")[at].values.take(each), pa.array((rows @ factors).ravel()), pa.array(np.tile(explained, len(rows)))],
                [id_col, "component", "deviation", "whitened", "explained"])

    return model.blocks.mapInArrow(scan, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the leading principal components of all of them, each with variance one."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", fixed_point(F.col("embedding")).alias("x"))
    model = fit(vectors)
    error = identity_error(model) if len(model.components) else 0.0
    return transform(model).select("vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", "explained",
                                   F.lit(error).alias("identity_error"))
