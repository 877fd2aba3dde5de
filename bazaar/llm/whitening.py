"""Whitened embeddings from the leading eigenvectors of their covariance.

The eigenvectors come from a block Jacobi-Davidson iteration.  The covariance is
never built: each step multiplies it with a few directions by one pass over the
centred vectors, which are stored in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.texts import read, stored

#: Components to return; scale and offset of the whole numbers made of entries.
COMPONENTS, SCALE, OFFSET = 32, 64, 1_000_000
#: Entries from which on a double doesn't hold every whole number.
LARGEST = 2.0 ** 52
#: Directions beyond the wanted ones to start with, steps of an inner solution, and
#: directions held before the search space shrinks, as a multiple of the wanted ones.
GUARD, INNER, SPACE = 4, 6, 4
#: Residuals of a locked pair and smallest variance of a component, both as a part
#: of the largest eigenvalue.
PRECISE, LEAST_VARIANCE = 1e-13, 1e-12
MOST_ROUNDS = 200

Product = Callable[[np.ndarray], np.ndarray]


def whole(vector: Column) -> Column:
    """``floor(64 * x) + 1000000`` of each entry; null for a vector that is null or
    holds an entry that is null, not finite or beyond ``LARGEST``."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    fits = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double")) * SCALE < LARGEST), F.lit(False)))
    return F.when(fits, F.transform(F.when(fits, scaled), lambda x: x + OFFSET))


def summed(parts: DataFrame, kind: str) -> list:
    """Sum of the arrays in column ``part``, place by place, without bringing them
    to the driver one by one."""
    sums = parts.select(F.posexplode("part").alias("place", "x")).groupBy("place").agg(F.sum(F.col("x").cast(kind)).alias("x"))
    return [row["x"] for row in sorted(sums.collect())]


def lists(values: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as Arrow lists."""
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype="int32") * values.shape[1], values.ravel())


class Vectors:
    """Vectors of whole numbers, stored in blocks, with their count, sums and mean."""

    def __init__(self, rows: DataFrame):
        """``rows`` has ``vec_id`` and ``x`` (array of long); shorter vectors go on
        with zero entries."""
        self.n, width = rows.agg(F.count("*"), F.max(F.size("x"))).first()
        self.width = width = width or 0

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                flat, length = batch.column("x").flatten().to_numpy(), batch.column("x").value_lengths().to_numpy()
                x = np.full((len(length), width), OFFSET, dtype="int64")
                x[np.arange(width) < length[:, None]] = flat
                ids = pa.ListArray.from_arrays([0, len(length)], batch.column("vec_id"))
                yield pa.RecordBatch.from_arrays([ids, pa.array([x.tobytes()])], names=["ids", "x"])

        rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "x")
        self.blocks = stored(rows.mapInArrow(pack, "ids array<long>, x binary"), "vector-blocks")
        # The mean is a whole number and a rest below one, so that centring is exact.
        self.middle, self.rest = np.zeros(width, dtype="int64"), np.zeros(width, dtype="int64")
        sums = [int(s) for s in self.over_blocks(lambda x: x.sum(axis=0), "long", "decimal(38,0)")]
        if sums:
            self.middle, self.rest = np.array([divmod(s, self.n) for s in sums], dtype="int64").T

    def over_blocks(self, function: Callable[[np.ndarray], np.ndarray], kind: str, sum_kind: str | None = None) -> list:
        """Sum of ``function`` over blocks of vectors less ``middle``."""
        middle, width = self.middle, self.width

        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for x in batch.column("x"):
                    part = function(np.frombuffer(x.as_py(), dtype="int64").reshape(-1, width) - middle)
                    yield pa.RecordBatch.from_arrays([lists(part.reshape(1, -1))], names=["part"])

        return summed(self.blocks.select("x").mapInArrow(each, f"part array<{kind}>"), sum_kind or kind)

    def mean_of(self, function: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Mean over all vectors of ``function`` of the centred vectors of a block."""
        rest = self.rest / max(self.n, 1)
        return np.array(self.over_blocks(lambda x: function(x - rest), "double")) / self.n

    def covariance_times(self, directions: np.ndarray) -> np.ndarray:
        """The covariance times the columns of ``directions``."""
        return self.mean_of(lambda x: x.T @ (x @ directions)).reshape(directions.shape)


def orthonormal(new: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Directions that span what ``new`` adds to ``others``."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), 1e-300)
    for _ in range(2):
        for other in others:
            new = new - other @ (other.T @ new)
        u, size, _ = np.linalg.svd(new, full_matrices=False)
        new = u[:, size > 1e-10]
    return new


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Solve ``product(x) = right`` by MINRES for all columns at a time, each with
    coefficients of its own; ``product`` is symmetric for each column."""
    def over(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros_like(a), where=np.abs(b) > 1e-300)

    x, beta = np.zeros_like(right), np.linalg.norm(right, axis=0)
    old, v = np.zeros_like(right), over(right, np.broadcast_to(beta, right.shape))
    w = [np.zeros_like(right), np.zeros_like(right)]
    left, first = beta.copy(), beta.copy()
    cosine, sine = [np.ones_like(beta)] * 2, [np.zeros_like(beta)] * 2
    coupling = np.zeros_like(beta)
    for _ in range(steps):
        next_v = product(v) - coupling * old
        alpha = (v * next_v).sum(axis=0)
        next_v = next_v - alpha * v
        beta = np.linalg.norm(next_v, axis=0)
        # Two earlier rotations, then a new one that takes ``beta`` off.
        above2, mixed = sine[0] * coupling, cosine[0] * coupling
        above1, diagonal = cosine[1] * mixed + sine[1] * alpha, cosine[1] * alpha - sine[1] * mixed
        length = np.hypot(diagonal, beta)
        cosine, sine = [cosine[1], over(diagonal, length)], [sine[1], over(beta, length)]
        w = [w[1], over(v - above1 * w[1] - above2 * w[0], np.broadcast_to(length, v.shape))]
        x = x + cosine[1] * left * w[1]
        left = -sine[1] * left
        old, v, coupling = v, over(next_v, np.broadcast_to(beta, v.shape)), beta
        if (np.abs(left) <= 1e-3 * first).all():
            break
    return x


def leading_pairs(product: Product, width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors (columns) of a
    symmetric positive matrix that is known by its products alone.

    Ritz pairs of a growing space are locked once their residual is down to
    rounding.  For the others a correction equation, projected off the locked and
    the current vectors, gives the directions that the space grows by.
    """
    wanted = min(wanted, width)
    start = np.random.default_rng(11).standard_normal((width, min(width, wanted + GUARD)))
    space, locked, values = orthonormal(start), np.zeros((width, 0)), np.zeros(0)
    image = product(space)
    for _ in range(MOST_ROUNDS):
        small = space.T @ image
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        open_ = min(wanted - len(values), space.shape[1])
        scale = max(values.max(initial=0), ritz[0], 1e-300)
        residual = image[:, :open_] - space[:, :open_] * ritz[:open_]
        residual -= locked @ (locked.T @ residual)
        done = np.linalg.norm(residual, axis=0) <= PRECISE * scale
        done = np.logical_and.accumulate(done)  # a smaller pair waits for the larger ones
        k = int(done.sum())
        locked, values = np.hstack([locked, space[:, :k]]), np.append(values, ritz[:k])
        space, image, ritz, residual = space[:, k:], image[:, k:], ritz[k:], residual[:, k:]
        if len(values) == wanted:
            return values, locked
        if space.shape[1] > SPACE * wanted:
            space, image = space[:, :wanted + GUARD], image[:, :wanted + GUARD]
        near, at = np.hstack([locked, space[:, :residual.shape[1]]]), ritz[:residual.shape[1]]

        def projected(v: np.ndarray) -> np.ndarray:
            v = v - near @ (near.T @ v)
            v = product(v) - at * v
            return v - near @ (near.T @ v)

        more = orthonormal(minres(projected, -residual, INNER), locked, space)[:, :width - locked.shape[1] - space.shape[1]]
        if more.shape[1]:
            space, image = np.hstack([space, more]), np.hstack([image, product(more)])
        else:  # nothing to add: take the rounding of many turns off
            space = orthonormal(space, locked)
            image = product(space)
    raise ArithmeticError("the eigenvectors did not converge")


def squares(x: np.ndarray, n: int, rest: np.ndarray) -> list[Decimal | None]:
    """Exact sum of squares of ``n * x - rest`` for each row; null beyond 38 digits."""
    most = int(np.abs(x).max(initial=1))
    if x.shape[1] * most * max(most, n) >= 2 ** 62:
        x, rest = x.astype(object), rest.astype(object)
    own = sum(int(r) ** 2 for r in rest)
    sums = (n * n * int(a) - 2 * n * int(b) + own for a, b in zip((x * x).sum(axis=1), x @ rest))
    return [Decimal(s) if s < 10 ** 38 else None for s in sums]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, whitened, deviation, n, explained, identity_error`` of each vector.

    ``vectors`` has ``vec_id`` and ``embedding``.  Entries become whole numbers
    (``whole``); vectors for which that gives null are left out.  ``whitened`` has one
    value for each of the leading eigenvectors of the covariance, ``explained`` each
    one's part of the variance.  ``deviation`` is the sum of squares of ``n * x`` less
    the sums of all vectors, ``identity_error`` the largest entry of the covariance of
    ``whitened`` less the identity.

    Directions without variance are no components, so a single vector, or copies of
    one, have empty lists.  Rows with equal or null ids all stay.  A shorter vector
    goes on with zero entries.  An empty table gives no rows.
    """
    rows = vectors.select("vec_id", whole(F.col("embedding")).alias("x")).where("x IS NOT NULL")
    x = Vectors(rows)
    values, directions, total, error = np.zeros(0), np.zeros((x.width, 0)), 1.0, 0.0
    if x.n and x.width:
        total = float(x.mean_of(lambda v: np.array([(v * v).sum()]))[0])
        values, directions = leading_pairs(x.covariance_times, x.width, components)
        kept = values > LEAST_VARIANCE * total
        values, directions = values[kept], directions[:, kept]
    scaled = directions / np.sqrt(values)
    if len(values):
        mean = x.mean_of(lambda v: (v @ scaled).sum(axis=0))
        found = x.mean_of(lambda v: (v @ scaled - mean).T @ (v @ scaled - mean)).reshape(len(values), -1)
        error = float(np.abs(found - np.eye(len(values))).max())
    n, width, middle, rest = x.n, x.width, x.middle, x.rest

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data in zip(batch.column("ids"), batch.column("x")):
                own = np.frombuffer(data.as_py(), dtype="int64").reshape(len(ids), width) - middle
                columns = [ids.values, lists((own - rest / n) @ scaled), pa.array(squares(own, n, rest), pa.decimal128(38, 0))]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "whitened", "deviation"])

    out = x.blocks.mapInArrow(project, "vec_id long, whitened array<double>, deviation decimal(38,0)")
    explained = F.array(*(F.lit(float(v)) for v in values / total)).cast("array<double>")
    return out.select("*", F.lit(n).cast("long").alias("n"), explained.alias("explained"), F.lit(error).alias("identity_error"))


def whitening_job(spark: SparkSession, base: str) -> DataFrame:
    """One row for each vector and component; ``deviation`` is null if no long holds it."""
    rows = whiten(read(spark, base, "embeddings"))
    rows = rows.select("*", F.posexplode("whitened").alias("at", "value"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
                       F.col("value").alias("whitened"), F.col("explained")[F.col("at")].alias("explained"), "identity_error")
