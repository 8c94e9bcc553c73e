"""Whitening of quantized embeddings: uncorrelated components of variance one, from exact arithmetic.

Embeddings become integer codes, so their scatter matrix is known exactly, and so is its characteristic
polynomial: tasks reduce the matrix to Hessenberg form modulo one prime each, and the remainders give the
coefficients.  Its roots are all real, which makes sign changes count them exactly; each is narrowed down far
beyond double precision, and inverse iteration on the almost singular matrix gives its component.  Nearly equal
variances, which trouble floating-point solvers, are told apart this way.
"""

from __future__ import annotations

import random
from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal, localcontext
from math import log2, prod
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.storage import saved

#: Codes are multiplied in digits of so many bits; sums over ROWS products of two stay exact in double precision.
DIGIT, ROWS = 20, 8192
#: Bits after the point to which roots are known, and decimal digits for solving.
POINT, DIGITS = 160, 120
PRIMES_PER_TASK = 16


def quantized(embedding: str, steps: int = 64, zero_point: int = 1_000_000) -> Column:
    """Codes ``floor(steps * c) + zero_point`` of an embedding; null where a component is null, not finite or beyond 2**50 steps."""
    components = F.col(embedding).cast("array<double>")
    usable = F.forall(components, lambda c: F.coalesce(F.abs(c * steps) < float(1 << 50), F.lit(False)))
    return F.when(usable, F.transform(components, lambda c: F.floor(c * steps).cast("long") + zero_point))


def _matrices(codes: pa.Array) -> Iterator[np.ndarray]:
    """The vectors of one length each, as rows."""
    widths, values = np.asarray(codes.value_lengths()), codes.flatten().to_numpy(zero_copy_only=False)
    of_value = np.repeat(widths, widths)
    for width in np.unique(widths[widths > 0]):
        yield values[of_value == width].reshape(-1, width)


def _digits(x: np.ndarray) -> list[np.ndarray]:
    """``x`` as digits of DIGIT bits, least first, with the last one signed."""
    digits = []
    while np.abs(x).max() >= 1 << DIGIT:
        digits.append((x & ((1 << DIGIT) - 1)).astype(float))
        x = x >> DIGIT
    return [*digits, x.astype(float)]


def scatter(codes: DataFrame) -> dict[int, tuple[int, list[int], np.ndarray]]:
    """For each length of the vectors in the only column of ``codes``: their number n, their sums S and n * sum(x x') - S S'.

    All are exact Python integers.  A task adds up its vectors and sends one row for each row of the matrix.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for x in _matrices(batch.column(0)):
                x = np.concatenate([x, np.ones((len(x), 1), np.int64)], axis=1)  # the last row adds up the vectors
                for at in range(0, len(x), ROWS):
                    digits = _digits(x[at : at + ROWS])
                    for i, a in enumerate(digits):
                        for j, b in enumerate(digits):
                            key = (x.shape[1], i + j)
                            sums[key] = sums.get(key, 0) + (a.T @ b).astype(np.int64).astype(object)
        rows = [(size, power, i, [str(v) for v in row]) for (size, power), total in sums.items() for i, row in enumerate(total)]
        columns = list(zip(*rows)) or [[]] * 4
        types = [pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.string())]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["size", "power", "i", "row"])

    def added(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.array([int(v) for v in row], dtype=object) << (DIGIT * power) for power, row in zip(rows["power"], rows["row"]))
        return pd.DataFrame({"size": [key[0]], "i": [key[1]], "row": [[str(v) for v in total]]})

    parts = codes.mapInArrow(partial, "size int, power int, i int, row array<string>")
    matrices = defaultdict(list)
    for size, _, row in sorted(parts.groupBy("size", "i").applyInPandas(added, "size int, i int, row array<string>").collect()):
        matrices[size].append([int(v) for v in row])
    found = {}
    for size, rows in matrices.items():
        whole = np.array(rows, dtype=object)
        n, sums = whole[-1, -1], whole[-1, :-1]
        found[size - 1] = (n, list(sums), n * whole[:-1, :-1] - np.outer(sums, sums))
    return found


def primes_below(limit: int, count: int) -> list[int]:
    """The ``count`` largest primes below ``limit``, which has to be under 3,215,031,751."""
    found, n = [], limit - 1 - limit % 2
    while len(found) < count:
        odd = n - 1
        twos = (odd & -odd).bit_length() - 1
        powers = ([pow(base, odd >> k, n) for k in range(twos, 0, -1)] for base in (2, 3, 5, 7))
        if all(p[0] == 1 or n - 1 in p for p in powers):
            found.append(n)
        n -= 2
    return found


def polynomials_modulo(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """Coefficients of the characteristic polynomial, lowest first, modulo each prime below 2**31."""
    size, p = len(matrix), np.array(primes)
    h, every, q = np.stack([(matrix % m).astype(np.int64) for m in primes]), np.arange(len(primes)), p[:, None, None]
    for m in range(size - 2):
        # Bring a row with a pivot up, then clear the column below it; columns follow, so the matrix stays similar.
        pivot = m + 1 + (h[:, m + 1 :, m] != 0).argmax(axis=1)
        h[every, m + 1], h[every, pivot] = h[every, pivot], h[every, m + 1]
        h[every, :, m + 1], h[every, :, pivot] = h[every, :, pivot], h[every, :, m + 1]
        inverse = np.array([pow(int(v), -1, prime) if v else 0 for v, prime in zip(h[:, m + 1, m], primes)])
        times = h[:, m + 2 :, m] * inverse[:, None] % p[:, None]
        h[:, m + 2 :, m:] = (h[:, m + 2 :, m:] - times[:, :, None] * h[:, m + 1, None, m:]) % q
        h[:, :, m + 1] = (h[:, :, m + 1] + (h[:, :, m + 2 :] * times[:, None, :] % q).sum(axis=2)) % p[:, None]
    # The polynomials of the leading blocks follow from those before them.
    blocks = np.zeros((len(primes), size + 1, size + 1), np.int64)
    blocks[:, 0, 0] = 1
    below = np.ones((len(primes), 1), np.int64)
    for k in range(size):
        if k:
            below = np.concatenate([below * h[:, k, k - 1, None] % p[:, None], np.ones((len(primes), 1), np.int64)], axis=1)
        weights = below * h[:, : k + 1, k] % p[:, None]
        less = (weights[:, :, None] * blocks[:, : k + 1] % q).sum(axis=1)
        blocks[:, k + 1, 1:] = blocks[:, k, :-1]
        blocks[:, k + 1] = (blocks[:, k + 1] - less) % p[:, None]
    return blocks[:, size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, lowest first, for a symmetric integer matrix without negative eigenvalues; primes are dealt over tasks."""
    size = len(matrix)
    # The sum of all coefficients' sizes is the product of 1 + eigenvalue, at most that of their mean.
    bits = 2 + size * log2(1 + int(np.trace(matrix)) / size)
    primes = primes_below(1 << 31, 1 + int(bits / 30.9))

    def remainders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            mine = batch["prime"].tolist()
            for at in range(0, len(mine), PRIMES_PER_TASK):
                some = mine[at : at + PRIMES_PER_TASK]
                yield pd.DataFrame({"prime": some, "coefficients": list(polynomials_modulo(matrix, some))})

    tasks = -(-len(primes) // PRIMES_PER_TASK)
    dealt = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks)
    found = dealt.mapInPandas(remainders, "prime long, coefficients array<long>").collect()
    modulus = prod(primes)
    shares = [(modulus // r["prime"]) * pow(modulus // r["prime"], -1, r["prime"]) for r in found]
    columns = zip(*(r["coefficients"] for r in found))
    values = [sum(share * c for share, c in zip(shares, column)) % modulus for column in columns]
    return [v - modulus if 2 * v > modulus else v for v in values]


class Roots:
    """The roots of a polynomial all of whose roots are real and none negative, in units of 2**-POINT."""

    def __init__(self, coefficients: list[int]) -> None:
        degree = len(coefficients) - 1
        self.scaled = [c << (POINT * (degree - k)) for k, c in enumerate(coefficients)]
        self.bound = -self.scaled[-2] + 1  # the sum of the roots

    def above(self, x: int) -> int:
        """Number of roots greater than ``x``: the sign changes of the polynomial moved by ``x``."""
        moved = list(self.scaled)
        for k in range(len(moved) - 1):
            for i in range(len(moved) - 2, k - 1, -1):
                moved[i] += x * moved[i + 1]
        signs = [c > 0 for c in moved if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def value(self, x: int) -> int:
        total = 0
        for c in reversed(self.scaled):
            total = total * x + c
        return total

    def largest(self, k: int) -> tuple[int, int]:
        """The unit (x, x + 1] that holds the k-th largest root, and that root's place among those in the unit, from 1."""
        low, high, over_low, over_high = 0, self.bound, len(self.scaled) - 1, 0
        while high - low > 1:
            middle = (low + high) // 2
            if over_low - over_high > 1:
                over = self.above(middle)
            else:  # one root is left, and the polynomial changes its sign there
                value = self.value(middle)
                over = over_low if value and (value > 0) == (over_high % 2 == 1) else over_high
            if over >= k:
                low, over_low = middle, over
            else:
                high, over_high = middle, over
        return low, k - over_high


def component(matrix: np.ndarray, root: int, place: int) -> np.ndarray:
    """Unit eigenvector for the root in the unit above ``root``; those of one unit, told apart by ``place``, are orthogonal."""
    size = len(matrix)
    with localcontext(prec=DIGITS):
        # An odd numerator over a power of two is never a root, so the matrix can be solved for.
        a = np.array([[Decimal(int(v) << (POINT + 1)) for v in row] for row in matrix], dtype=object)
        a[np.diag_indices(size)] -= Decimal(2 * root + 1)
        order = list(range(size))
        for k in range(size):
            pivot = k + int(np.abs(a[k:, k]).argmax())
            a[[k, pivot]], order[k], order[pivot] = a[[pivot, k]], order[pivot], order[k]
            a[k + 1 :, k] /= a[k, k]
            a[k + 1 :, k + 1 :] -= np.outer(a[k + 1 :, k], a[k, k + 1 :])
        pick, basis = random.Random(size), []
        for _ in range(place):
            v = np.array([Decimal(pick.randint(1, 1 << 20)) for _ in range(size)], dtype=object)
            for _ in range(2):
                v = v[order]
                for k in range(size):
                    v[k + 1 :] -= a[k + 1 :, k] * v[k]
                for k in reversed(range(size)):
                    v[k] /= a[k, k]
                    v[:k] -= a[:k, k] * v[k]
                for other in basis:
                    v = v - other * v.dot(other)
                v = v / v.dot(v).sqrt()
            basis.append(v)
        return basis[-1].astype(float)


class Whitening(NamedTuple):
    """What turns vectors of one length into components: number and sums of the fitted vectors, unit vectors, and shares of the variance."""

    n: int
    sums: list[int]
    directions: np.ndarray
    roots: list[float]
    explained: list[float]

    def centred(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``x - sums / n`` without cancellation, and the exact sum over the components of ``(n * x - sums)`` squared."""
        whole, rest = np.array([divmod(int(s), int(self.n)) for s in self.sums], dtype=object).T
        x = x - whole.astype(np.int64)
        scaled = x.astype(object) * self.n - rest if np.abs(x).max(initial=0) * self.n >= 1 << 28 else x * int(self.n) - rest.astype(np.int64)
        return x - (rest / self.n).astype(float), (scaled * scaled).sum(axis=1)

    def apply(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        centred, deviation = self.centred(x)
        return centred @ self.directions * (float(self.n) / np.sqrt(self.roots)), deviation


def fit_whitening(codes: DataFrame, components: int = 16) -> dict[int, Whitening]:
    """A :class:`Whitening` for each length of the vectors in the only column of ``codes``, fitted on all its rows.

    Components are ordered by falling variance, up to ``components`` of them; those without variance are left out.
    Each component is worked out by a task of its own.
    """
    fitted = {}
    for width, (n, sums, matrix) in scatter(codes).items():
        spark, trace = codes.sparkSession, int(np.trace(matrix))
        roots = Roots(characteristic_polynomial(spark, matrix)) if trace else None
        count = min(components, roots.above(0)) if trace else 0

        def solve(batches: Iterator[pd.DataFrame], matrix=matrix, roots=roots) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for k in batch["id"]:
                    root, place = roots.largest(int(k))
                    yield pd.DataFrame({"k": [k], "root": [str(root)], "direction": [component(matrix, root, place)]})

        found = sorted(spark.range(1, count + 1, 1, count).mapInPandas(solve, "k long, root string, direction array<double>").collect()) if count else []
        values = [(int(r["root"]) + 0.5) / (1 << POINT) for r in found]
        directions = np.array([r["direction"] for r in found]).reshape(count, width).T
        fitted[width] = Whitening(n, sums, directions, values, [v / trace for v in values])
    return fitted


def identity_errors(codes: DataFrame, fitted: dict[int, Whitening]) -> dict[int, float]:
    """How far the covariance of the whitened rows of ``codes`` is from the identity, in its worst entry, for each length."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for x in _matrices(batch.column(0)):
                w, _ = fitted[x.shape[1]].apply(x)
                i, j = np.indices((w.shape[1] + 1, w.shape[1] + 1)).reshape(2, -1)
                w = np.concatenate([w, np.ones((len(w), 1))], axis=1)
                yield pa.RecordBatch.from_pandas(pd.DataFrame({"width": x.shape[1], "i": i, "j": j, "total": (w.T @ w).ravel()}), preserve_index=False)

    rows = codes.mapInArrow(products, "width long, i long, j long, total double").groupBy("width", "i", "j").agg(F.sum("total")).collect()
    errors = {}
    for width, fit in fitted.items():
        sums = np.zeros((len(fit.roots) + 1,) * 2)
        for w, i, j, total in rows:
            if w == width:
                sums[i, j] = total
        means = sums[-1, :-1] / float(fit.n)
        errors[width] = float(np.abs(sums[:-1, :-1] / float(fit.n) - np.outer(means, means) - np.eye(len(means))).max(initial=0))
    return errors


def whiten(vectors: DataFrame, components: int = 16, codes_col: str = "codes") -> DataFrame:
    """The rows of ``vectors`` whose codes are not null, with ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    Codes are arrays of long without nulls.  Each distinct vector counts once in the fit, and there are ``n``; vectors
    of each length are whitened by themselves.  ``whitened`` has variance one in each component, ``explained`` is the
    component's share of the variance, ``deviation`` is the sum of ``(n * code - sum of codes)`` squared, and
    ``identity_error`` is measured on the whitened vectors.  Existing columns of these names are replaced.  Vectors
    that are all equal have no components, empty ones too.  An empty table gives an empty table.
    """
    vectors = vectors.drop("n", "deviation", "whitened", "explained", "identity_error").where(F.col(codes_col).isNotNull())
    distinct = saved(vectors.select(codes_col).distinct())
    fitted = fit_whitening(distinct, components)
    errors = identity_errors(distinct, fitted)

    @F.arrow_udf("struct<n: long, deviation: decimal(38,0), whitened: array<double>, explained: array<double>, identity_error: double>")
    def applied(codes: pa.Array) -> pa.Array:
        widths, out = np.asarray(codes.value_lengths()), [{"n": None, "whitened": [], "explained": []}] * len(codes)
        for x in _matrices(codes):
            fit, error = fitted[x.shape[1]], errors[x.shape[1]]
            whitened, deviation = fit.apply(x)
            for at, w, d in zip(np.flatnonzero(widths == x.shape[1]), whitened, deviation):
                out[at] = {"n": int(fit.n), "deviation": Decimal(int(d)), "whitened": w, "explained": fit.explained, "identity_error": error}
        return pa.array(out, result)

    result = pa.struct(
        {"n": pa.int64(), "deviation": pa.decimal128(38, 0), "whitened": pa.list_(pa.float64()), "explained": pa.list_(pa.float64()), "identity_error": pa.float64()}
    )
    return vectors.withColumn("__fit", applied(codes_col)).select(*vectors.columns, "__fit.*")


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Up to 16 whitened components of every embedding, in steps of a 64th."""
    vectors = spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id", quantized("embedding").alias("codes"))
    parts = whiten(vectors).withColumn("part", F.explode(F.arrays_zip("whitened", "explained", F.sequence(F.lit(1), F.size("whitened")).alias("k"))))
    return parts.select(
        "vec_id",
        F.col("part.k").alias("component"),
        "n",
        F.col("deviation").try_cast("long").alias("deviation"),
        "part.whitened",
        "part.explained",
        "identity_error",
    )
