"""Whitening: vectors on their main components, each scaled to variance one.

The components are the right singular vectors of the centred table of vectors X. They
come from Golub-Kahan-Lanczos bidiagonalisation, which only needs products of X with a
short vector. Each step is one Spark job over blocks of rows: a task forms its part of
y = Xw and of X'y, and sums over tasks come back, a number per dimension.

The left vectors u, as long as the table, are never stored. Each is X times a short
vector, which is kept instead; X'u is kept too, so both sides are fully
reorthogonalised from short vectors alone. The singular vectors of the small
bidiagonal matrix turn the basis into components and give their deviations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.session import run_dir

BLOCK_NUMBERS = 1 << 18  # in a block of rows
CONVERGED = 1e-14  # error of a component's product with X, against the largest deviation
LARGEST = 9.2e18  # of a long


class CentredTable:
    """Products with the centred table of whole-number vectors, kept as blocks in the shared folder."""

    def __init__(self, vectors: DataFrame, column: str, width: int) -> None:
        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = batch[column].flatten().to_numpy().reshape(-1, width)
                for start in range(0, len(rows), max(1, BLOCK_NUMBERS // width)):
                    part = rows[start:start + max(1, BLOCK_NUMBERS // width)]
                    yield pa.RecordBatch.from_arrays([pa.array([part.astype("<i8").tobytes()], pa.binary())], ["rows"])

        path = f"{run_dir(vectors.sparkSession, 'whitening')}/blocks"
        vectors.select(column).mapInArrow(blocks, "rows binary").write.parquet(path)
        self.blocks = vectors.sparkSession.read.parquet(path)
        self.width = width
        counted = self._total(lambda x: np.append(x.sum(axis=0), len(x)), "bigint")
        self.sums = [counted.get(d, 0) for d in range(width)]
        self.n = counted.get(width, 0)

    def _total(self, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> dict[int, float]:
        """Sum over all blocks of a short vector made of each."""
        width = self.width

        def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for block in batch["rows"]:
                    made = part(np.frombuffer(block.as_buffer(), "<i8").reshape(-1, width))
                    total = made if total is None else total + made
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total)], ["place", "value"])

        rows = self.blocks.mapInArrow(parts, f"place bigint, value {kind}").groupBy("place").agg(F.sum("value")).collect()
        return dict(map(tuple, rows))

    def centred(self) -> Callable[[np.ndarray], np.ndarray]:
        """Function that subtracts the mean: its whole part first, which is exact."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n / self.n for s in self.sums])
        return lambda x: (x - whole) - rest

    def products(self, w: np.ndarray) -> tuple[float, np.ndarray, float]:
        """Of y = Xw: its squared length and X'y; also the sum of all squares in X."""
        centre = self.centred()

        def part(block: np.ndarray) -> np.ndarray:
            x = centre(block)
            y = x @ w
            return np.concatenate([y @ x, [y @ y, np.vdot(x, x)]])

        found = self._total(part)
        return found[self.width], np.array([found[d] for d in range(self.width)]), found[self.width + 1]

    def second_moments(self, directions: np.ndarray) -> np.ndarray:
        """Covariance of the table's rows projected on the given directions."""
        centre, k = self.centred(), directions.shape[1]

        def part(block: np.ndarray) -> np.ndarray:
            y = centre(block) @ directions
            return np.concatenate([(y.T @ y).ravel(), y.sum(axis=0)])

        found = self._total(part)
        values = np.array([found[i] for i in range(k * k + k)]) / self.n
        return values[:k * k].reshape(k, k) - np.outer(values[k * k:], values[k * k:])


def _away_from(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """The part of a vector that is orthogonal to the basis; twice, as once leaves rounding errors."""
    for _ in range(2):
        for b in basis:
            vector = vector - (b @ vector) * b
    return vector


def main_components(table: CentredTable, components: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Main components (columns), their variances in falling order, and the variance of all dimensions together.

    Components without variance are left out, so there may be fewer.
    """
    random = np.random.default_rng(7)
    width = table.width
    right: list[np.ndarray] = []
    left: list[np.ndarray] = []  # w of each left vector u = Xw
    images: list[np.ndarray] = []  # X'u of each left vector
    alphas: list[float] = []
    betas: list[float] = []
    following = random.standard_normal(width)
    following /= np.linalg.norm(following)
    scale = 0.0
    while len(right) < width:
        right.append(following)
        w = following.copy()
        for earlier, image in zip(left, images):
            w -= (image @ following) * earlier
        square, image, squares = table.products(w)
        scale = max(scale, squares ** 0.5)
        alpha = square ** 0.5
        if alpha > CONVERGED * scale:
            left.append(w / alpha)
            images.append(image / alpha)
        else:  # no variance beside what earlier vectors explain
            alpha = 0.0
            left.append(np.zeros(width))
            images.append(np.zeros(width))
        alphas.append(alpha)
        following = _away_from(images[-1], right)
        beta = float(np.linalg.norm(following))
        if beta <= CONVERGED * scale:  # the basis is closed: go on with any other direction
            beta = 0.0
            following = _away_from(random.standard_normal(width), right)
        norm = np.linalg.norm(following)
        following = following / norm if norm else following
        u, deviations, turned = np.linalg.svd(np.diag(alphas) + np.diag(betas, 1))
        betas.append(beta)
        wanted = min(components, width)
        if beta and len(right) >= wanted and (beta * np.abs(u[-1, :wanted]) <= CONVERGED * scale).all():
            break
    variances = deviations ** 2 / table.n
    kept = int((variances[:components] > 1e-20 * scale ** 2 / table.n).sum())
    return (turned[:kept] @ np.array(right)).T, variances[:kept], scale ** 2 / table.n


def projected(vector: Column, table: CentredTable, directions: np.ndarray) -> Column:
    """Struct of each vector's ``deviation`` (squared distance from the sum, n times the vector) and ``whitened`` coordinates."""
    n, width, centre = table.n, table.width, table.centred()
    sums = np.array(table.sums, np.int64)

    @F.arrow_udf("deviation bigint, whitened array<double>")
    def coordinates(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            x = batch.flatten().to_numpy().reshape(-1, width)
            centred = centre(x)
            away = n * x - sums  # long arithmetic is exact as long as the result fits
            fits = float(n) ** 2 * (centred ** 2).sum(axis=1) < LARGEST
            y = centred @ directions
            offsets = np.arange(len(x) + 1, dtype=np.int32) * directions.shape[1]
            yield pa.StructArray.from_arrays([pa.array((away * away).sum(axis=1), mask=~fits),
                                              pa.ListArray.from_arrays(pa.array(offsets), pa.array(y.ravel()))], ["deviation", "whitened"])

    return coordinates(vector)


def whiten(vectors: DataFrame, identifier: str, column: str, components: int = 32) -> DataFrame:
    """Vectors of whole numbers on their main components, one row per vector and component.

    Returned are: the identifier, ``component`` (from 1, by falling variance), ``n`` (vectors),
    ``deviation`` (sum over dimensions of (n x - sum)^2, null where a long can't hold it),
    ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error``
    (largest difference between the covariance of the results and the identity).

    Null vectors, and vectors of another length than most, are left out; a vector may not
    hold nulls. Rows with equal or null identifiers each count. Without any variance
    there are no components and so no rows.
    """
    kind = vectors.schema[identifier].dataType.simpleString()
    lengths = vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("width")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("width")).first()
    spark = vectors.sparkSession
    empty = spark.createDataFrame([], f"`{identifier}` {kind}, component int, n bigint, deviation bigint, whitened double, "
                                      "explained double, identity_error double")
    if most is None:
        return empty
    used = vectors.where(F.size(column) == most["width"])
    table = CentredTable(used, column, most["width"])
    basis, variances, total = main_components(table, components)
    if not variances.size:
        return empty
    directions = basis / np.sqrt(variances)
    error = float(np.abs(table.second_moments(directions) - np.eye(variances.size)).max())
    explained = F.array(*[F.lit(float(v / total)) for v in variances])
    return (used.select(identifier, projected(F.col(column), table, directions).alias("at"))
            .select(identifier, "at.deviation", F.posexplode("at.whitened").alias("place", "whitened"))
            .select(identifier, (F.col("place") + 1).cast("int").alias("component"), F.lit(table.n).cast("bigint").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))
