"""Many penalised multinomial logistic models fitted in the same passes over the rows.

A grid search fits the same rows again and again with other penalties. Here
every pass computes the gradients of all models that haven't converged yet: the
rows lie in blocks of a matrix, and the class scores of all models are one
matrix product per block. The number of Spark jobs is that of one fit, and the
rows are read once for all models.

Between two passes the driver holds the coefficients alone (models x classes x
features) and moves them: the curvature of the loss is at most half the second
moments of the features, whatever the coefficients, so a step that minimises
this bound plus the penalty never needs a line search. Steps are accelerated by
momentum, which a model drops when it stops helping.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabkit.session import checkpoint_dir

BLOCK_ROWS = 2048
GROUPED = 64  # partitions whose sums are added together
SWEEPS = 10  # over the coordinates of a penalised step
TOLERANCE = 1e-5  # largest change of a coefficient, relative to the largest coefficient


class Block(NamedTuple):
    """Neighbouring rows as a matrix, without the columns that are 0 in all of them."""

    x: np.ndarray  # rows x used columns; column 0 is the intercept's
    used: np.ndarray
    y: np.ndarray
    weight: np.ndarray
    features: int  # columns of the whole matrix


def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of a partition's rows (x, y, weight), as the bytes of their matrices.

    All rows are read before the first block is returned: a process that sends
    large blocks while its task still sends it rows can come to a standstill.
    """
    blocks = []
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            x = part.column(0).flatten().to_numpy().reshape(part.num_rows, -1)
            x = np.hstack((np.ones((len(x), 1)), x))
            used = np.flatnonzero(x.any(axis=0))
            columns = {"x": x[:, used], "used": used, "y": part.column(1).to_numpy(), "weight": part.column(2).to_numpy()}
            blocks.append(pa.RecordBatch.from_pydict({name: pa.array([values.tobytes()], pa.binary()) for name, values in
                                                      columns.items()} | {"features": pa.array([x.shape[1]], pa.int32())}))
    yield from blocks


def training_blocks(rows: DataFrame, features: str, label: str, weight: str | None = None) -> RDD:
    """The rows as :class:`Block` with a leading column of ones, saved to the checkpoint folder.

    Blocks are smallest where neighbouring rows have the same dummies set.
    Persist them for several passes, or every pass converts them anew.
    """
    checkpoint_dir(rows.sparkSession)
    plain = rows.select(vector_to_array(features).alias("x"), F.col(label).cast("int").alias("y"),
                        (F.col(weight) if weight else F.lit(1.0)).cast("double").alias("weight"))

    def unpack(row) -> Block:
        used = np.frombuffer(row.used, dtype=np.int64)
        return Block(np.frombuffer(row.x).reshape(-1, len(used)), used, np.frombuffer(row.y, dtype=np.int32),
                     np.frombuffer(row.weight), row.features)

    saved = plain.mapInArrow(pack_rows, "x binary, used binary, y binary, weight binary, features int").checkpoint()
    return saved.rdd.mapPartitions(lambda part: iter([unpack(row) for row in part]))


def _total(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    total = next(arrays, None)
    for array in arrays:
        total = total + array
    return iter(() if total is None else (total,))


def total_of(parts: RDD) -> np.ndarray:
    """Sum of equal arrays, always in the same order; in two steps where there are too many for the driver."""
    added = parts.mapPartitions(_total)
    if parts.getNumPartitions() > GROUPED:
        numbered = added.mapPartitionsWithIndex(lambda i, arrays: ((i // GROUPED, (i, array)) for array in arrays))
        grouped = numbered.groupByKey(-(-parts.getNumPartitions() // GROUPED)).mapValues(
            lambda found: sum(array for _, array in sorted(found, key=lambda pair: pair[0])))
        return sum(array for _, array in sorted(grouped.collect(), key=lambda pair: pair[0]))
    return added.reduce(np.add)


def _scores(block: Block, weights: np.ndarray) -> np.ndarray:
    """Rows x models x classes."""
    models, classes, _ = weights.shape
    used = weights[:, :, block.used].reshape(models * classes, -1)
    return (block.x @ used.T).reshape(len(block.x), models, classes)


def _moments(block: Block) -> np.ndarray:
    out = np.zeros((block.features, block.features))
    out[np.ix_(block.used, block.used)] = block.x.T @ block.x
    return out


def fit_jointly(blocks: RDD, classes: int, points: list[tuple[float, float]], max_iter: int) -> np.ndarray:
    """Coefficients (models x classes x (intercept, features)) for every penalty (reg_param, elastic_net).

    Each model minimises mean log loss + reg_param * (elastic_net * |w|_1 +
    (1 - elastic_net) / 2 * |w|^2), without a penalty on the intercept.
    """
    spark_context = blocks.context
    # Second moments and number of rows.
    moments = total_of(blocks.map(_moments))
    rows = moments[0, 0]
    features = len(moments)
    # A little more than the bound, so that equal or constant columns have a solution too.
    bound = moments / (2 * rows) + 1e-9 * np.eye(features)
    free = np.arange(features) > 0  # all but the intercept are penalised
    l1 = np.array([r * a for r, a in points])
    l2 = np.array([r * (1 - a) for r, a in points])
    inverse = [np.linalg.inv(bound + np.diag(penalty * free)) for penalty in l2]

    best = np.zeros((len(points), classes, features))
    before, ahead = best.copy(), best.copy()
    momentum = np.ones(len(points))
    active = np.arange(len(points))
    for _ in range(max_iter):
        sent = spark_context.broadcast(ahead[active])

        def gradient(block: Block, sent=sent) -> np.ndarray:
            p = _scores(block, sent.value)
            p -= p.max(axis=2, keepdims=True)
            np.exp(p, out=p)
            p /= p.sum(axis=2, keepdims=True)
            p[np.arange(len(p)), :, block.y] -= 1
            out = np.zeros(sent.value.shape)
            out[:, :, block.used] = (p.reshape(len(p), -1).T @ block.x).reshape(*sent.value.shape[:2], -1)
            return out

        slope = total_of(blocks.map(gradient)) / rows
        sent.destroy()
        before[active] = best[active]
        sparse = l1[active] > 0
        for n, model in zip(np.flatnonzero(~sparse), active[~sparse]):
            start = ahead[model]
            best[model] = start - (slope[n] + l2[model] * free * start) @ inverse[model]
        if sparse.any():
            chosen = active[sparse]
            best[chosen] = _lasso_steps(ahead[chosen], slope[sparse], bound, l1[chosen], l2[chosen], best[chosen])
        change = best[active] - before[active]
        # Momentum that points against the last change only delays: start it anew.
        stale = ((ahead[active] - best[active]) * change).sum(axis=(1, 2)) > 0
        previous = np.where(stale, 1.0, momentum[active])
        momentum[active] = (1 + np.sqrt(1 + 4 * previous ** 2)) / 2
        pull = np.where(stale, 0.0, (previous - 1) / momentum[active])
        ahead[active] = best[active] + pull[:, None, None] * change
        moved = np.abs(change).max(axis=(1, 2)) > TOLERANCE * np.maximum(1, np.abs(best[active]).max(axis=(1, 2)))
        active = active[moved]
        if not len(active):
            break
    return best


def _lasso_steps(start: np.ndarray, slope: np.ndarray, bound: np.ndarray, l1: np.ndarray, l2: np.ndarray,
                 guess: np.ndarray) -> np.ndarray:
    """Minimum of the bound around ``start`` plus the penalties, by coordinates, from a first guess, for all models."""
    models, classes, features = start.shape

    def by_feature(values: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(values.reshape(models * classes, features).T)

    weights = by_feature(guess)
    rest = by_feature(slope) + bound @ (weights - by_feature(start))
    l1, l2 = np.repeat(l1, classes), np.repeat(l2, classes)
    for _ in range(SWEEPS):
        largest = 0.0
        for j in range(features):
            target = bound[j, j] * weights[j] - rest[j]
            # Feature 0 is the intercept.
            new = (np.sign(target) * np.maximum(np.abs(target) - l1, 0) / (bound[j, j] + l2) if j else target / bound[0, 0])
            step = new - weights[j]
            rest += bound[:, j, None] * step
            weights[j] = new
            largest = max(largest, np.abs(step).max())
        if largest < 1e-7:
            break
    return weights.T.reshape(models, classes, features)


def confusion_by_model(blocks: RDD, weights: np.ndarray) -> np.ndarray:
    """Rows of every actual and predicted class index under every model, in one pass; ties to the lower index.

    Labels that no model knows have the index after the last class.
    """
    models, classes, _ = weights.shape
    sent = blocks.context.broadcast(weights)

    def count(block: Block) -> np.ndarray:
        cells = (np.arange(models) * (classes + 1) + block.y[:, None]) * classes + _scores(block, sent.value).argmax(axis=2)
        return np.bincount(cells.ravel(), minlength=models * (classes + 1) * classes)

    counts = total_of(blocks.map(count)) if not blocks.isEmpty() else np.zeros(models * (classes + 1) * classes, int)
    return counts.reshape(models, classes + 1, classes)
