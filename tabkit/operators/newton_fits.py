"""Unpenalised multinomial logistic models by Newton's method.

Where features are correlated or nearly separate the classes, steps along the
gradient need hundreds of passes over the rows and still stop short of the
optimum. Newton's method takes the curvature into account and needs about a
dozen. Every pass adds up the loss, its slope and its curvature on the
executors; the driver holds these sums alone (classes x features, squared).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark import RDD

from tabkit.operators.joint_fits import Block, total_of

TOLERANCE = 1e-6  # of a feature's sum over a class that the model may miss
NEVER = 40.0  # lowers the score of a class that no row with a dummy has; its best coefficient is minus infinity


def _class_sums(block: Block, classes: int) -> np.ndarray:
    """Sums of the absolute features by class; the last row is 0 for columns of zeros and ones."""
    out = np.zeros((classes + 1, block.features))
    member = (block.y[:, None] == np.arange(classes)) * block.weight[:, None]
    out[:-1, block.used] = member.T @ np.abs(block.x)
    out[-1, block.used] = np.abs(block.x - block.x ** 2).sum(axis=0)
    return out


def _derivatives(blocks: Iterator[Block], weights: np.ndarray) -> Iterator[np.ndarray]:
    """Loss, slope and curvature of the rows in one array."""
    classes, features = weights.shape
    loss, slope, curvature = 0.0, np.zeros(weights.shape), np.zeros((weights.size, weights.size))
    for x, used, y, weight, _ in blocks:
        score = x @ weights[:, used].T
        score -= score.max(axis=1, keepdims=True)
        p = np.exp(score)
        total = p.sum(axis=1)
        rows = np.arange(len(y))
        loss += weight @ (np.log(total) - score[rows, y])
        p /= total[:, None]
        root = np.sqrt(weight)[:, None]
        products = ((p * root)[:, :, None] * x[:, None, :]).reshape(len(y), -1)
        at = (np.arange(classes)[:, None] * features + used).ravel()
        block = -(products.T @ products)
        own = (products.T @ (x * root)).reshape(classes, len(used), len(used))
        for k in range(classes):
            part = slice(k * len(used), (k + 1) * len(used))
            block[part, part] += own[k]
        curvature[np.ix_(at, at)] += block
        p[rows, y] -= 1
        slope[:, used] += (p * weight[:, None]).T @ x
    yield np.concatenate(([loss], slope.ravel(), curvature.ravel()))


def _newton_step(slope: np.ndarray, curvature: np.ndarray, free: np.ndarray) -> np.ndarray:
    at = np.flatnonzero(free)
    curvature = curvature[np.ix_(at, at)]
    size = np.sqrt(np.maximum(np.diag(curvature), 0))
    scale = np.divide(1, size, out=np.zeros_like(size), where=size > 0)
    # The small addition picks one of the equal solutions of redundant columns.
    scaled = curvature * scale[:, None] * scale + 1e-10 * np.eye(len(at))
    step = np.zeros(free.size)
    step[at] = -scale * np.linalg.solve(scaled, scale * slope.ravel()[at])
    return step.reshape(free.shape)


def fit_unpenalised(blocks: RDD, classes: int, max_iter: int) -> tuple[np.ndarray, int]:
    """Coefficients (classes x (intercept, features)), centred over the classes, and the number of passes."""
    context = blocks.context
    sums = total_of(blocks.map(lambda block: _class_sums(block, classes)))
    never = (sums[:-1] == 0) & (sums[-1] == 0)
    best, best_loss = np.where(never, -NEVER, 0.0), np.inf
    step, passes = np.zeros(best.shape), 0
    while passes < max_iter:
        sent = context.broadcast(best + step)
        found = total_of(blocks.mapPartitions(lambda part, sent=sent: _derivatives(part, sent.value)))
        sent.destroy()
        passes += 1
        loss, slope = found[0], found[1:1 + best.size].reshape(best.shape)
        if not loss <= best_loss * (1 + 1e-12):
            if np.abs(step).max() < 1e-12 * np.abs(best).max():
                break
            step = step / 2
            continue
        best, best_loss = best + step, loss
        missed = np.abs(slope) > TOLERANCE * sums[:-1] + 1e-7
        if not missed.any():
            break
        step = _newton_step(slope, found[1 + best.size:].reshape(best.size, best.size), ~never)
        step[never & missed] -= NEVER
    return best - best.mean(axis=0), passes


def first_order_sums(blocks: RDD, weights: np.ndarray) -> np.ndarray:
    """Sums of every feature over the rows of a class: as the model expects them, and as they are."""
    classes, features = weights.shape
    sent = blocks.context.broadcast(weights)

    def sums(block: Block) -> np.ndarray:
        score = block.x @ sent.value[:, block.used].T
        p = np.exp(score - score.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        out = np.zeros((2, classes, features))
        out[0][:, block.used] = (p * block.weight[:, None]).T @ block.x
        out[1][:, block.used] = ((block.y[:, None] == np.arange(classes)) * block.weight[:, None]).T @ block.x
        return out

    return total_of(blocks.map(sums))
