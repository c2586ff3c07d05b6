"""Whitening of embeddings along their principal components, through the singular values of the centred rows.

The covariance matrix is never formed, since that would square the rounding errors:

1. Each task reduces its centred rows block by block to a triangular matrix (QR), and
   these matrices are reduced in the same way until one is left. Its right singular
   vectors are those of all rows.
2. Householder reflections turn it into a bidiagonal matrix.
3. The differential quotient-difference algorithm with shifts (dqds) finds the singular
   values of that matrix to full precision.
4. A twisted factorisation gives the vector of each value.

Only matrices as wide as a vector reach the driver, however many rows there are.

Entries are rounded down to steps of 1/1024 and counted as whole numbers, so that
sums are exact and do not depend on how rows are dealt to tasks.

Left out are vectors that are null, hold a null, an infinity, a NaN or an entry
beyond ``LARGEST``, or are not as long as most (of two lengths as frequent, the
greater one counts). Repeated rows each count. Directions without any variance
have no component, so equal vectors alone, or a single one, give an empty result,
as does an empty table. Other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 8
STEPS = 1024  # steps of an entry between two whole numbers
OFFSET = 100_000  # added to every entry
LARGEST = 2.0**20
BLOCK_ROWS = 4096  # rows of one QR step
EPS = float(np.finfo(float).eps)
TINY = 1e-290


def read_steps(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors of a list column are whole and ``width`` long, and their entries as whole steps."""
    fits = np.asarray(pc.equal(pc.list_value_length(vectors), width).fill_null(False))
    entries = vectors.filter(pa.array(fits)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
    whole = (np.abs(entries) <= LARGEST).all(axis=1)  # false for NaN too
    fits[fits] = whole
    return fits, np.floor(STEPS * entries[whole]).astype(np.int64) + OFFSET


@dataclass
class Centre:
    """Exact sums of all rows: ``total = count * floor + rest`` in each dimension."""

    count: int
    floor: np.ndarray
    rest: np.ndarray

    def centred(self, steps: np.ndarray) -> np.ndarray:
        return (steps - self.floor) - self.rest / self.count

    def deviations(self, steps: np.ndarray) -> pa.Array:
        """Sum over dimensions of ``(count * steps - total) ** 2``, exact; null beyond 38 digits."""
        apart = steps - self.floor
        if self.count * float(np.abs(apart).max(initial=0) + 1) < 2.0**62:
            scaled = self.count * apart - self.rest
            if (scaled.astype(float)**2).sum(axis=1).max(initial=0) < 2.0**62:
                return pa.array((scaled**2).sum(axis=1)).cast(pa.decimal128(38, 0))
        scaled = self.count * apart.astype(object) - self.rest.astype(object)
        return pa.array([Decimal(v) if v < 10**38 else None for v in (scaled**2).sum(axis=1)], pa.decimal128(38, 0))


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper neighbours and right factor ``v`` with ``matrix = u @ bidiagonal @ v.T``."""
    left, size = matrix.copy(), len(matrix)
    right = np.eye(size)

    def reflection(x: np.ndarray) -> np.ndarray:
        """Unit vector whose reflection leaves only the first entry of ``x``."""
        mirror = x.copy()
        mirror[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(mirror)
        return mirror / length if length else mirror

    for k in range(size):
        mirror = reflection(left[k:, k])
        left[k:, k:] -= 2 * np.outer(mirror, mirror @ left[k:, k:])
        if k + 1 < size:
            mirror = reflection(left[k, k + 1:])
            left[k:, k + 1:] -= 2 * np.outer(left[k:, k + 1:] @ mirror, mirror)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ mirror, mirror)
    return np.diag(left).copy(), np.diag(left, 1).copy(), right


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], int]:
    """One shifted transform, and where it turned negative (the length if nowhere)."""
    new_q, new_e, d = [], [], q[0] - shift
    for i, below in enumerate(e):
        if d < 0:
            return new_q, [d], i
        new_q.append(max(d + below, TINY))
        ratio = q[i + 1] / new_q[i]
        new_e.append(below * ratio)
        d = d * ratio - shift
    if d < 0:
        return new_q, [d], len(e)
    return [*new_q, d], new_e, len(q)


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """All squared singular values of a bidiagonal matrix by dqds, the largest first."""
    found, blocks = [], [([float(x) for x in diagonal**2], [float(x) for x in upper**2], 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        guess = 0.0
        while len(q) > 1:
            small = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= EPS * (shifted + min(q[i], q[i + 1]))), None)
            if small is not None:  # two matrices from here on
                blocks.append((q[:small + 1], e[:small], shifted))
                q, e, guess = q[small + 1:], e[small + 1:], 0.0
                continue
            for _ in range(4):
                new_q, new_e, at = _qd_step(q, e, guess)
                if at == len(q):
                    break
                # A shift that fails at the very end exceeds the smallest value by about what is missing there.
                guess = max(0.0, (guess + new_e[0]) * (1 - 4 * EPS)) if at == len(e) else guess / 4
            else:
                guess = 0.0
                new_q, new_e, _ = _qd_step(q, e, guess)
            shifted, q, e = shifted + guess, new_q, new_e
            guess = max(0.0, q[-1] - e[-1]) if e[-1] < q[-1] else 0.0
        found.append(shifted + q[0])
    return np.sort(found)[::-1]


def singular_vector(diagonal: np.ndarray, upper: np.ndarray, value: float, others: list[np.ndarray]) -> np.ndarray:
    """Right vector of a squared singular value, orthogonal to ``others``, by a twisted factorisation.

    The matrix is factored from both ends; the two meet where their remainder is smallest, and the vector is read off
    the factors from there. Where a value occurs several times, other meeting points give its other vectors.
    """
    size = len(diagonal)
    pivots = diagonal**2
    factors = upper / diagonal[:-1]
    from_top, from_bottom = np.empty(size), np.empty(size)
    down, up = np.zeros(size), np.zeros(size)  # factors towards the next entry
    barely = EPS * EPS * value  # in place of zero, which nothing can be divided by
    rest = -value
    for i in range(size - 1):
        from_top[i] = rest
        pivot = rest + pivots[i] or barely
        down[i] = pivots[i] * factors[i] / pivot
        rest = down[i] * factors[i] * rest - value
    from_top[-1] = rest
    rest = pivots[-1] - value
    for i in range(size - 2, -1, -1):
        from_bottom[i + 1] = rest
        rest = rest or barely
        ratio = pivots[i] / (pivots[i] * factors[i]**2 + rest or barely)
        up[i] = factors[i] * ratio
        rest = rest * ratio - value
    from_bottom[0] = rest
    best = np.zeros(size)
    for meet in np.argsort(np.abs(from_top + from_bottom + value)):
        vector = np.zeros(size)
        vector[meet] = 1.0
        for i in range(meet - 1, -1, -1):
            vector[i] = -down[i] * vector[i + 1]
        for i in range(meet, size - 1):
            vector[i + 1] = -up[i] * vector[i]
        vector /= np.linalg.norm(vector)
        for _ in range(2):
            for other in others:
                vector -= (vector @ other) * other
        if np.linalg.norm(vector) > np.linalg.norm(best):
            best = vector
        if np.linalg.norm(best) > 0.5:
            break
    return best / np.linalg.norm(best)


def principal_components(triangle: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of a square matrix and their right vectors (columns), at most ``most`` and none of zero."""
    diagonal, upper, right = bidiagonalise(triangle)
    values = squared_singular_values(diagonal, upper)
    values = values[:most][values[:most] > (EPS * len(values))**2 * max(values.max(initial=0), TINY)]
    floor = EPS * EPS * float(np.abs(diagonal).max(initial=0) + np.abs(upper).max(initial=0)) + TINY
    diagonal = np.where(np.abs(diagonal) < floor, floor, diagonal)
    vectors: list[np.ndarray] = []
    for k, value in enumerate(values):
        near = [v for v, other in zip(vectors, values, strict=False) if other - value < 1e-3 * values[k]]
        vectors.append(singular_vector(diagonal, upper, float(value), near))
    directions = right @ np.array(vectors).reshape(-1, len(triangle)).T
    return values, directions / np.linalg.norm(directions, axis=0)


def _fold(parts: DataFrame, merge: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | None:
    """Merge the matrices that tasks left (``part``, as rows of ``width`` numbers), in groups and then all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, width = None, 1
        for batch in batches:
            for width, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                part = np.frombuffer(part).reshape(-1, width)
                held = part if held is None else merge(held, part)
        if held is not None:
            yield _part(held)

    grouped = parts.repartition(F.xxhash64("part")).mapInArrow(run, PART)
    last = grouped.repartition(1).mapInArrow(run, PART).first()
    return np.frombuffer(last["part"]).reshape(-1, last["width"]) if last else None


PART = "width long, part binary"


def _part(matrix: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([matrix.shape[1]], pa.int64()), pa.array([np.ascontiguousarray(matrix).tobytes()], pa.binary())],
                                      names=["width", "part"])


def _reduce(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.concatenate([a, b]), mode="r")


def _join_moments(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join counts, means and centred products (first row, second row, the others) of two groups of rows."""
    n, apart = a[0, 0] + b[0, 0], b[1] - a[1]
    joined = a + b
    joined[1] = a[1] + apart * (b[0, 0] / n)
    joined[2:] += np.outer(apart, apart) * (a[0, 0] * b[0, 0] / n)
    return joined


def find_centre(rows: DataFrame) -> Centre | None:
    """Sums of the vectors that count, by one aggregated row for each dimension."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1)
            for width in filter(None, pc.unique(pc.list_value_length(vectors)).to_pylist()):
                _, steps = read_steps(vectors, width)
                if len(steps):
                    yield pa.RecordBatch.from_arrays([pa.array([width], pa.int64()), pa.array([len(steps)], pa.int64()),
                                                      pa.array([steps.sum(axis=0)], pa.list_(pa.int64()))], names=["width", "n", "sums"])

    sums = rows.mapInArrow(run, "width long, n long, sums array<long>").select("width", "n", F.posexplode("sums").alias("dimension", "total"))
    by_width = sums.groupBy("width", "dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    chosen = sums.where("dimension = 0").groupBy("width").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    if chosen is None:
        return None
    totals = np.array([r["total"] for r in by_width.where(F.col("width") == chosen["width"]).orderBy("dimension").collect()], dtype=np.int64)
    return Centre(chosen["n"], totals // chosen["n"], totals % chosen["n"])


WHITENED = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, components: int = COMPONENTS, column: str = "embedding") -> DataFrame:
    """Every vector's coordinates along the principal components, scaled to variance 1.

    Reads ``vec_id`` and ``column``. Returns a row for each vector and component: ``vec_id``, ``component`` (from 1, by
    falling variance), ``n`` (vectors that count), ``deviation`` (exact squared distance from the mean, times ``n``
    squared), ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error`` (how far the
    covariance of the whitened vectors is from the identity at most).
    """
    spark = vectors.sparkSession
    rows = vectors.select(vectors["vec_id"].cast("long").alias("vec_id"), vectors[column].cast("array<double>").alias("vector"))
    centre = find_centre(rows)
    if centre is None:
        return spark.createDataFrame([], WHITENED)
    width = len(centre.floor)

    def triangles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, width))
        for batch in batches:
            centred = centre.centred(read_steps(batch.column(1), width)[1])
            for at in range(0, len(centred), BLOCK_ROWS):
                held = _reduce(held, centred[at:at + BLOCK_ROWS])
        yield _part(held)

    triangle = np.zeros((width, width))
    reduced = _fold(rows.mapInArrow(triangles, PART), _reduce)
    triangle[:len(reduced)] = reduced
    values, directions = principal_components(triangle, components)
    if not len(values):
        return spark.createDataFrame([], WHITENED)
    scaled, shares = directions * np.sqrt(centre.count / values), values / (triangle**2).sum()

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            white = centre.centred(read_steps(batch.column(1), width)[1]) @ scaled
            if len(white):
                mean = white.mean(axis=0)
                part = np.concatenate([np.full((1, len(mean)), float(len(white))), [mean], (white - mean).T @ (white - mean)])
                held = part if held is None else _join_moments(held, part)
        if held is not None:
            yield _part(held)

    joined = _fold(rows.mapInArrow(moments, PART), _join_moments)
    error = float(np.abs(joined[2:] / joined[0, 0] - np.eye(len(values))).max())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        many = len(values)
        for batch in batches:
            fits, steps = read_steps(batch.column(1), width)
            count = len(steps)
            each = pa.array(np.repeat(np.arange(count), many))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(fits)).take(each), pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), count)),
                 pa.array(np.full(count * many, centre.count)), centre.deviations(steps).take(each),
                 pa.array((centre.centred(steps) @ scaled).ravel()), pa.array(np.tile(shares, count)), pa.array(np.full(count * many, error))],
                names=[c.split()[0] for c in WHITENED.split(", ")])

    return rows.mapInArrow(write, WHITENED)
