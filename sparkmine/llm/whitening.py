"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

With X the centred vectors as rows, the bidiagonalisation builds orthonormal u and v with
X v_j = alpha_j u_j + beta_(j-1) u_(j-1) and the reverse for X'u. The singular value decomposition
of the small bidiagonal matrix then gives the principal components and their deviations.

The u have an entry for each row of the table. They are never stored: each is X c for a short
vector c, so one pass over the rows multiplies by X and then by X', and what the driver sees are
vectors as long as one embedding. Both bases are orthogonalised again in full at every step.

Entries are rounded down to a grid of 1/64. Sums are then exact integers, and the centre does not
depend on the order of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.plans.output import write_table

COMPONENTS = 32
GRID = 64
LARGEST = 2.0**40
BLOCK_ENTRIES = 1 << 19

# Relative to the largest singular value: residuals that count as none, and deviations that do.
NEGLIGIBLE = 1e-13
SMALLEST = 1e-8


def _usable(embeddings: DataFrame, ident: str, vector: str) -> tuple[DataFrame, int]:
    """Rows (vec_id, vec) with whole finite vectors of the table's length, and that length."""
    entries = F.col(vector).cast("array<double>")
    whole = F.forall(entries, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    rows = embeddings.select(F.col(ident).cast("long").alias("vec_id"), entries.alias("vec")).where(whole & (F.size(entries) > 0))
    longest = rows.groupBy(F.size("vec").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = longest["length"] if longest else 0
    return rows.where(F.size("vec") == length), length


def _packed(rows: DataFrame, length: int) -> DataFrame:
    """The vectors on the grid, as blocks of up to BLOCK_ENTRIES 64-bit integers."""
    step = max(1, BLOCK_ENTRIES // max(1, length))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                x = np.floor(GRID * part["vec"].flatten().to_numpy()).astype(np.int64)
                ids = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part["vec_id"])
                yield pa.RecordBatch.from_arrays([ids, pa.array([x.tobytes()], pa.binary())], ["ids", "x"])

    return write_table(rows.mapInArrow(pack, "ids array<long>, x binary"), "embedding_blocks")


def _total(blocks: DataFrame, length: int, add: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all blocks of the 1-d array that ``add`` makes of a block's matrix."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for x in batch["x"]:
                part = add(np.frombuffer(x.as_buffer(), np.int64).reshape(-1, length))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    value = F.col("value").cast("decimal(20,0)") if kind == "long" else F.col("value")
    rows = blocks.select("x").mapInArrow(sums, f"at long, value {kind}").groupBy("at").agg(F.sum(value).alias("value")).collect()
    return np.array([r["value"] for r in sorted(rows, key=lambda r: r["at"])])


class Centred:
    """The rows of a packed table less their mean, which is ``sums / n``."""

    def __init__(self, blocks: DataFrame, length: int):
        self.blocks, self.length = blocks, length
        found = _total(blocks, length, lambda x: np.append(x.sum(0), len(x)), "long")
        self.n = int(found[-1])
        self.whole = np.array([int(s) // self.n for s in found[:-1]], np.int64)
        self.rest = np.array([int(s) % self.n for s in found[:-1]], np.int64)

    def rows(self) -> Callable[[np.ndarray], np.ndarray]:
        whole, part = self.whole, self.rest / self.n
        return lambda x: (x - whole) - part

    def product(self, c: np.ndarray) -> np.ndarray:
        """X'(X c) with the squared length of X c behind it, in one pass."""
        centred = self.rows()

        def add(x: np.ndarray) -> np.ndarray:
            x = centred(x)
            y = x @ c
            return np.append(x.T @ y, y @ y)

        return _total(self.blocks, self.length, add, "double").astype(float)


def leading_directions(product: Callable[[np.ndarray], np.ndarray], length: int, wanted: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of X and their right singular vectors, as columns.

    ``product`` maps c to X'(X c) and the squared length of X c. Steps go on until the wanted values have converged or the
    space is exhausted. Where it splits, a fresh direction continues the search, so repeated
    singular values are found as well. Directions without any deviation are left out.
    """
    random = np.random.default_rng(seed)
    right = np.zeros((length, 0))
    left, images = np.zeros((length, 0)), np.zeros((length, 0))  # u = X c by its c, and X'u
    alphas: list[float] = []
    betas: list[float] = []
    scale = 0.0

    def fresh() -> np.ndarray:
        v = random.standard_normal(length)
        for _ in range(3):
            v -= right @ (right.T @ v)
            v /= np.linalg.norm(v)
        return v

    v, beta = fresh(), 0.0
    while True:
        right = np.column_stack([right, v])
        c = v - beta * left[:, -1] if beta else v.copy()
        found = product(c)
        image, square = found[:-1], float(found[-1])
        for _ in range(2):
            overlap = left.T @ image
            c, image, square = c - left @ overlap, image - images @ overlap, square - float(overlap @ overlap)
        alpha = np.sqrt(max(0.0, square))
        scale = max(scale, alpha)
        if alpha <= SMALLEST * scale:
            alpha, c, image = 0.0, np.zeros(length), np.zeros(length)
        else:
            c, image = c / alpha, image / alpha
        alphas.append(alpha)
        left, images = np.column_stack([left, c]), np.column_stack([images, image])
        rest = image - alpha * v
        for _ in range(2):
            rest -= right @ (right.T @ rest)
        beta = float(np.linalg.norm(rest))
        scale = max(scale, beta)
        u, values, vt = np.linalg.svd(np.diag(alphas) + np.diag(betas, 1))
        settled = len(values) >= wanted and np.all(beta * np.abs(u[-1, :wanted]) <= NEGLIGIBLE * values[0])
        split = beta <= NEGLIGIBLE * scale
        if right.shape[1] == length or (settled and not split):
            break
        v, beta = (fresh(), 0.0) if split else (rest / beta, beta)
        betas.append(beta)
    kept = values[:wanted] > SMALLEST * values[0]
    return values[:wanted][kept], (right @ vt.T)[:, :wanted][:, kept]


def whiten(embeddings: DataFrame, components: int = COMPONENTS, ident: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Project every vector on the leading components of all of them, each scaled to variance 1.

    Returns for each row and component, numbered from 1 by falling variance: ``vec_id, component,
    n`` (vectors in all), ``deviation`` (the exact sum of (n * x - sums)^2 over the entries x on
    the grid), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of the result is from the identity, at most).

    Rows whose vector is null, empty, or holds a null, a non-finite entry or one of 2**40 and more
    are left out, as are those of another length than most. Repeated rows count each time.
    Components without variance are left out, so an empty table, a single vector or equal
    vectors give no rows. Other columns play no part.
    """
    rows, length = _usable(embeddings, ident, vector)
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not length:
        return embeddings.sparkSession.createDataFrame([], schema)
    blocks = _packed(rows, length)
    table = Centred(blocks, length)
    values, directions = leading_directions(table.product, length, min(components, length))
    if not len(values):
        return embeddings.sparkSession.createDataFrame([], schema)
    n, whole, rest, centred = table.n, table.whole, table.rest, table.rows()
    projection = directions * (np.sqrt(n) / values)

    def spread(x: np.ndarray) -> np.ndarray:
        x = centred(x)
        y = x @ projection
        return np.append((y.T @ y).ravel(), (x * x).sum())

    found = _total(blocks, length, spread, "double").astype(float)
    covariance = found[:-1].reshape(len(values), -1) / n
    error = float(np.abs(covariance - np.eye(len(values))).max())
    explained = values**2 / found[-1]
    numbers = np.arange(1, len(values) + 1, dtype=np.int32)

    def deviations(x: np.ndarray) -> pa.Array:
        x = x - whole
        if max(1.0, float(np.abs(x).max()) + 1) * n * np.sqrt(length) < 2.0**31:
            return pa.array(((n * x - rest) ** 2).sum(1)).cast(pa.decimal128(38, 0))
        exact = ((n * x.astype(object) - rest.astype(object)) ** 2).sum(1)
        return pa.array([Decimal(int(d)) for d in exact], pa.decimal128(38, 0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(numbers)
        for batch in batches:
            for ids, data in zip(batch["ids"], batch["x"]):
                x = np.frombuffer(data.as_buffer(), np.int64).reshape(-1, length)
                each = pa.array(np.repeat(np.arange(len(x)), k))
                size = len(x) * k
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.values.take(each), pa.array(np.tile(numbers, len(x))), pa.array(np.full(size, n)),
                        deviations(x).take(each), pa.array((centred(x) @ projection).ravel()),
                        pa.array(np.tile(explained, len(x))), pa.array(np.full(size, error)),
                    ],
                    [f.split()[0] for f in schema.split(", ")],
                )

    return blocks.mapInArrow(project, schema)
