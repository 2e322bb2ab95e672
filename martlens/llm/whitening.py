"""Whiten embeddings by the exact spectrum of their integer scatter matrix.

Embeddings are rounded to integers, so the scatter of all distinct ones is an
integer matrix, summed without any rounding.  Its characteristic polynomial is
found modulo many primes by reduction to Hessenberg form, and put together by
the Chinese remainder theorem.  All its roots are real, so the number of roots
above a point is the number of sign changes in the polynomial shifted there;
halving intervals isolates each root to any precision.  Inverse iteration at a
root in as many digits then gives the directions that belong to it.

Only sums over vectors leave the tasks, of the size of the scatter matrix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.functions.workers import ship_package
from martlens.llm.blocks import packed
from martlens.llm.storage import saved

COMPONENTS = 16
#: An entry c becomes floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
#: Roots are found to this many binary digits after the point.
ROOT_BITS = 96
#: Sums of integers travel in digits of this many bits, so that adding them never overflows.
DIGIT_BITS = 40


class Model(NamedTuple):
    """Of ``n`` distinct vectors: their sums by dimension, and directions by falling variance.

    ``directions`` has a column for each component, ``spread`` its standard
    deviation, ``explained`` its share of all variance.  ``identity_error`` is
    how far the whitened vectors' covariance is from the identity at most.
    """

    n: int
    sums: list[int]
    directions: np.ndarray
    spread: np.ndarray
    explained: np.ndarray
    identity_error: float


def _integers(vectors: DataFrame, dimensions: int | None = None) -> DataFrame:
    """``vec_id`` and ``x``, the vector as 64-bit integers, of every usable row."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vector = batch.column("embedding")
            sizes = vector.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            entries = SCALE * vector.flatten().fill_null(math.nan).to_numpy(zero_copy_only=False).astype(float)
            entries[~(np.abs(entries) < 2.0**61)] = math.nan
            first = np.cumsum(sizes) - sizes
            unusable = np.r_[0, np.cumsum(np.isnan(entries))]
            kept = (sizes > 0) & (unusable[first + sizes] == unusable[first])
            if dimensions is not None:
                kept &= sizes == dimensions
            x = np.floor(np.nan_to_num(entries)).astype(np.int64) + SHIFT
            rows = np.flatnonzero(kept)
            ids = batch.column("vec_id").take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([ids, packed([x[first[i] : first[i] + sizes[i]] for i in rows])], ["vec_id", "x"])

    ship_package(vectors.sparkSession)
    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(convert, "vec_id long, x binary")


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The batch's vectors as rows of 64-bit integers."""
    return np.frombuffer(b"".join(batch.column("x").to_pylist()), np.int64).reshape(batch.num_rows, -1)


def scatter(deviations: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of columns, as Python integers."""
    largest = int(np.abs(deviations).max(initial=0))
    if largest**2 >= 1 << 50:
        exact = deviations.astype(object)
        return exact.T @ exact
    # Doubles add integers exactly below 2 ** 53.
    rows = (1 << 53) // max(1, largest**2)
    parts = (deviations[i : i + rows].astype(float) for i in range(0, len(deviations), rows))
    return sum((p.T @ p).astype(np.int64).astype(object) for p in parts)


def _exact_sums(fit_list: DataFrame, centre: np.ndarray, products: bool) -> np.ndarray:
    """Sums of the deviations from ``centre``, or of their products by pair of dimensions."""
    d = len(centre)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((d, d) if products else d, object)
        for batch in batches:
            if batch.num_rows:
                away = _matrix(batch) - centre
                total = total + (scatter(away) if products else away.astype(object).sum(axis=0))
        cells = []
        for cell, value in enumerate(total.ravel().tolist()):
            sign, left, digit = (-1 if value < 0 else 1), abs(value), 0
            while left:
                cells.append((cell, digit, sign * (left & ((1 << DIGIT_BITS) - 1))))
                left, digit = left >> DIGIT_BITS, digit + 1
        columns = zip(*cells) if cells else [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["cell", "digit", "value"])

    out = np.zeros(d * d if products else d, object)
    summed = fit_list.select("x").mapInArrow(add, "cell long, digit long, value long").groupBy("cell", "digit").agg(F.sum("value"))
    for cell, digit, value in summed.collect():  # a few rows for each cell
        out[cell] += value << (DIGIT_BITS * digit)
    return out.reshape(d, d) if products else out


def primes(count: int) -> list[int]:
    """The largest primes below 2 ** 31."""
    small = [p for p in range(2, 50) if all(p % q for q in range(2, p))]
    # Below 3.2e9 a number that passes for the bases 2, 3, 5 and 7 is prime.
    def passes(n: int, base: int) -> bool:
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        x = pow(base, odd, n)
        return x in (1, n - 1) or any((x := x * x % n) == n - 1 for _ in range(twos - 1))

    found, n = [], (1 << 31) - 1
    while len(found) < count:
        if all(n % p for p in small) and all(passes(n, b) for b in (2, 3, 5, 7)):
            found.append(n)
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, moduli: list[int]) -> np.ndarray:
    """The characteristic polynomial modulo each prime; coefficient k belongs to the k-th power."""
    d, p = len(matrix), np.array(moduli, np.int64)
    h = np.stack([(matrix % m).astype(np.int64) for m in moduli])
    every, column, cube = np.arange(len(p)), p[:, None], p[:, None, None]
    for k in range(1, d - 1):
        # Each modulus has its own pivot; where there is none, the column is done and the factors are 0.
        pivot = k + np.argmax(h[:, k:, k - 1] != 0, axis=1)
        h[every, pivot], h[every, k] = h[every, k], h[every, pivot]
        h[every, :, pivot], h[every, :, k] = h[every, :, k], h[every, :, pivot]
        inverse = np.array([pow(int(x), -1, int(m)) if x else 0 for x, m in zip(h[:, k, k - 1], p)], np.int64)
        factor = h[:, k + 1 :, k - 1] * inverse[:, None] % column
        h[:, k + 1 :] = (h[:, k + 1 :] - factor[:, :, None] * h[:, k, None, :] % cube) % cube
        h[:, :, k] = (h[:, :, k] + (h[:, :, k + 1 :] * factor[:, None, :] % cube).sum(axis=2)) % column
    # The polynomials of the leading blocks, each from those before it.
    leading = np.zeros((len(p), d + 1, d + 1), np.int64)
    leading[:, 0, 0] = 1
    for m in range(d):
        chain, weights = np.ones(len(p), np.int64), np.zeros((len(p), m + 1), np.int64)
        for i in range(m, -1, -1):
            weights[:, i] = chain * h[:, i, m] % p
            chain = chain * h[:, i, i - 1] % p if i else chain
        below = (weights[:, :, None] * leading[:, : m + 1] % cube).sum(axis=1) % column
        leading[:, m + 1] = (np.roll(leading[:, m], 1, axis=1) - below) % column
    return leading[:, d]


def remaindered(residues: np.ndarray, moduli: list[int]) -> list[int]:
    """The integers nearest 0 with these residues, by column."""
    product = math.prod(moduli)
    basis = [product // m * pow(product // m, -1, m) for m in moduli]
    values = [sum(b * r for b, r in zip(basis, column)) % product for column in residues.T.tolist()]
    return [v - product if 2 * v > product else v for v in values]


def characteristic_polynomial(spark, matrix: np.ndarray) -> list[int]:
    """Coefficients for a positive semi-definite integer matrix, lowest power first.

    The moduli are shared out over tasks.
    """
    d, mean = len(matrix), max(1, -(-int(np.trace(matrix)) // len(matrix)))
    # No coefficient is larger than if all roots were equal to their mean.
    largest = max(math.comb(d, k) * mean**k for k in range(d + 1))
    moduli = primes((2 * largest).bit_length() // 30 + 1)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column("id").to_pylist()
            if numbers:
                found = polynomial_modulo(matrix, [moduli[i] for i in numbers])
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.tolist(), pa.list_(pa.int64()))], ["id", "residues"])

    tasks = min(len(moduli), spark.sparkContext.defaultParallelism)
    rows = sorted(spark.range(0, len(moduli), 1, tasks).mapInArrow(find, "id long, residues array<long>").collect())
    return remaindered(np.array([r.residues for r in rows], object), moduli)


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots are larger: the sign changes after a shift, as all roots are real."""
    shifted = list(polynomial)
    for i in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += point * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, bits: int = ROOT_BITS) -> list[tuple[int, int]]:
    """The largest positive roots, times ``2 ** bits`` and rounded up, with their multiplicities.

    The polynomial has real roots only.  Roots that agree in all digits count
    as one.  The last one's multiplicity can exceed what ``count`` asks for.
    """
    d = len(polynomial) - 1
    scaled = [c << (bits * (d - k)) for k, c in enumerate(polynomial)]
    value = lambda x: sum_of_powers(scaled, x)
    top = 1 << (abs(scaled[d - 1]).bit_length() + 1)
    found, open_parts = [], [(0, top, 0, roots_above(scaled, 0))]
    # The upper half of an interval is always looked into first.
    while open_parts and sum(m for _, m in found) < count:
        low, high, above, upto = open_parts.pop()
        inside = upto - above
        if not inside:
            continue
        if inside == 1 and value(low):
            # Between simple bounds the sign tells on which side the root lies.
            sign = value(low) > 0
            while high - low > 1:
                middle = (low + high) // 2
                at = value(middle)
                low, high = (middle, high) if at and (at > 0) == sign else (low, middle)
        if high - low == 1:
            found.append((high, inside))
            continue
        middle = (low + high) // 2
        n = roots_above(scaled, middle)
        open_parts += [(low, middle, n, upto), (middle, high, above, n)]
    return found


def sum_of_powers(coefficients: list[int], x: int) -> int:
    """The polynomial's value at x."""
    total = 0
    for c in reversed(coefficients):
        total = total * x + c
    return total


def null_space(matrix: np.ndarray, root: int, multiplicity: int, bits: int = ROOT_BITS) -> np.ndarray:
    """Unit vectors that the matrix only stretches, by ``root / 2 ** bits``: inverse iteration in integers.

    Rows are eliminated once.  Every solution then grows along the wanted
    directions by as many digits as the root has.
    """
    d, digits = len(matrix), 2 * bits + 64
    upper = (matrix * (1 << digits)).astype(object)
    upper[np.arange(d), np.arange(d)] -= root << (digits - bits)
    steps = []
    for k in range(d):
        pivot = k + int(np.argmax([abs(x) for x in upper[k:, k]]))
        upper[[k, pivot]] = upper[[pivot, k]]
        upper[k, k] = upper[k, k] or 1
        factors = np.array([(x << digits) // upper[k, k] for x in upper[k + 1 :, k]], object)
        upper[k + 1 :, k:] -= (factors[:, None] * upper[k, k:][None]) >> digits
        steps.append((pivot, factors))

    def solved(right: np.ndarray) -> np.ndarray:
        y = right.copy()
        for k, (pivot, factors) in enumerate(steps):
            y[[k, pivot]] = y[[pivot, k]]
            y[k + 1 :] -= (factors * y[k]) >> digits
        for k in range(d - 1, -1, -1):
            y[k] = ((y[k] - ((upper[k, k + 1 :] * y[k + 1 :]).sum() >> digits if k < d - 1 else 0)) << digits) // upper[k, k]
        return y

    unit = lambda y: (y << digits) // max(1, *(abs(x) for x in y))
    rng = np.random.default_rng(1)
    found = []
    for _ in range(multiplicity):
        y = np.array([int(x) << digits for x in rng.integers(-1000, 1000, d)], object)
        y = unit(solved(unit(solved(y))))
        found.append([x / (1 << digits) for x in y])
    # Directions of one root are any that are at right angles.
    directions, _ = np.linalg.qr(np.array(found).T)
    return directions * np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(multiplicity)])


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Model:
    """Find the main directions of ``embedding`` among all distinct rounded vectors.

    Rows with a null vector, null or non-finite entries or entries of 2 ** 55 and
    more are left out, and so are vectors that are not as long as most.
    Directions without any variance are not components, so there may be fewer
    than asked for, and none in an empty table.
    """
    spark = vectors.sparkSession
    distinct = saved(_integers(vectors).groupBy("x").agg(F.count("*").alias("repeats")), "vectors")
    sizes = distinct.groupBy(F.octet_length("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return Model(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    n, d, fit_list = sizes["count"], sizes["size"] // 8, distinct.where(F.octet_length("x") == sizes["size"])
    centre = np.array([s // n for s in _exact_sums(fit_list, np.zeros(d, np.int64), False)], np.int64)
    rest = _exact_sums(fit_list, centre, False)
    matrix = n * _exact_sums(fit_list, centre, True) - np.outer(rest, rest)
    sums = [int(r + n * c) for r, c in zip(rest, centre.tolist())]
    total = int(np.trace(matrix))
    roots = largest_roots(characteristic_polynomial(spark, matrix), components) if total else []
    directions = np.concatenate([np.zeros((d, 0)), *(null_space(matrix, *root) for root in roots)], axis=1)[:, :components]
    sizes = np.repeat([root / (1 << ROOT_BITS) for root, _ in roots], [m for _, m in roots])[:components]
    model = Model(n, sums, directions, np.sqrt(sizes) / n, sizes / max(1, total), 0.0)
    return model._replace(identity_error=_identity_error(fit_list, model)) if roots else model


def _projected(x: np.ndarray, model: Model) -> np.ndarray:
    """Whitened rows: exact deviations from the mean, turned and scaled."""
    whole, rest = zip(*(divmod(s, model.n) for s in model.sums))
    away = (x - np.array(whole, np.int64)).astype(float) - np.array(rest, float) / model.n
    return away @ model.directions / model.spread


def _identity_error(fit_list: DataFrame, model: Model) -> float:
    """Largest difference between the whitened vectors' covariance and the identity."""
    k = len(model.spread)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for batch in batches:
            if batch.num_rows:
                y = _projected(_matrix(batch), model)
                total += np.concatenate([y.T @ y, y.sum(axis=0)[None]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    sums = np.zeros((k + 1) * k)
    for cell, value in fit_list.select("x").mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect():
        sums[cell] = value / model.n
    covariance = sums[:-k].reshape(k, k) - np.outer(sums[-k:], sums[-k:])
    return float(np.abs(covariance - np.eye(k)).max())


def whitened(vectors: DataFrame, model: Model) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` of every row that ``fit`` can use, repeated ones included.

    ``whitened`` holds the vector's place along each component.  ``deviation``
    is the squared distance from the mean, times the square of ``model.n``; null
    if it exceeds 64 bits.
    """
    d = len(model.sums)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, rest = (np.array(x, np.int64) for x in zip(*(divmod(s, model.n) for s in model.sums)))
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch)
            # Wraps around beyond 64 bits, which does not matter if the sum fits in again.
            away = model.n * (x - whole) - rest
            near = ((model.n * (x - whole).astype(float) - rest) ** 2).sum(axis=1)
            deviation = pa.array((away * away).sum(axis=1), mask=near >= 2.0**63)
            y = _projected(x, model)
            offsets = pa.array(np.arange(len(x) + 1) * y.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), deviation, pa.ListArray.from_arrays(offsets, pa.array(y.ravel()))], ["vec_id", "deviation", "whitened"])

    rows = _integers(vectors, d)
    return (rows if d else rows.limit(0)).mapInArrow(place, "vec_id long, deviation long, whitened array<double>")
