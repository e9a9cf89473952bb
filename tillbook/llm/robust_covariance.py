"""Minimum-covariance-determinant estimates for any number of groups at once, in built-in functions only.

From the coordinate-wise median, concentration steps (Rousseeuw and Van Driessen, 1999) refit each group to the points
closest to its current estimate, until no determinant falls any more. A step is one aggregation: points are summed
into narrow bands of distance, and the innermost bands make up the new core, so no group is ever sorted or gathered.
Matrices are flat arrays, row by row.
"""

import logging
from collections.abc import Sequence
from itertools import combinations_with_replacement
from math import sqrt
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import join_back
from tillbook.sources.scratch import IterationCheckpoint

log = logging.getLogger(__name__)

_BINS_PER_LOG_UNIT = 32
_LOG_DET_TOLERANCE = 0.01

# The interquartile range of a standard normal distribution.
_IQR_PER_SIGMA = 1.349


def fit_mcd(
    points: DataFrame,
    noise: Sequence[float],
    support: float = 0.75,
    max_steps: int = 100,
) -> DataFrame:
    """Per ``scope``, however small, a ``model`` of the ``support`` share of its tightest ``point`` rows.

    A model has ``center``, ``precision`` and ``log_det``. ``noise`` is the least standard deviation of each coordinate,
    and is added to the covariance, which keeps it invertible where most points agree (Boudt et al., 2020). A fit that
    is still improving after ``max_steps`` ends there with a warning.
    """
    passes = IterationCheckpoint()
    step = _ConcentrationStep(noise, support)
    models = passes.advance(_fit_initial_models(points, noise))
    for _ in range(max_steps):
        models = passes.advance(
            step(join_back(points, models.select("scope", "model"), ["scope"]))
        )
        if models.where(F.col("gain") > _LOG_DET_TOLERANCE).isEmpty():
            break
    else:
        log.warning(
            "Some covariance estimates had not settled after %d steps", max_steps
        )
    return models.select("scope", "model")


def pool_models(weighted: DataFrame, keys: Sequence[str], dims: int) -> DataFrame:
    """Per key, one ``model`` from several whose ``weight`` adds up to 1: the weighted product of their densities.

    Precisions are averaged, not covariances, so an estimate that outliers have widened loses its say.
    """
    weight = F.col("weight")
    center = F.col("model.center")
    precision = F.col("model.precision")
    cells = [F.sum(weight * precision[cell]) for cell in range(dims * dims)]
    pulls = [
        F.sum(weight * value)
        for value in _matrix_vector_product(precision, center, dims)
    ]
    summed = weighted.groupBy(*keys).agg(
        F.array(*cells).alias("precision"), F.array(*pulls).alias("pull")
    )
    inverted = summed.withColumn("inverse", _invert_matrix(F.col("precision"), dims))
    pooled_center = F.array(
        *_matrix_vector_product(F.col("inverse.precision"), F.col("pull"), dims)
    ).alias("center")
    model = F.struct(
        pooled_center, "precision", (-F.col("inverse.log_det")).alias("log_det")
    )
    return inverted.select(*keys, model.alias("model"))


def squared_distance(point: Column, model: Column, dims: int) -> Column:
    """The squared Mahalanobis distance of a point from a model; null without a model."""
    offset = [point[i] - model["center"][i] for i in range(dims)]
    precision = model["precision"]
    return sum(
        precision[i * dims + j] * offset[i] * offset[j] * (1 if i == j else 2)
        for i, j in _upper_triangle_indices(dims)
    )


def _matrix_vector_product(matrix: Column, vector: Column, dims: int) -> list[Column]:
    return [
        sum(matrix[i * dims + j] * vector[j] for j in range(dims)) for i in range(dims)
    ]


def _fit_initial_models(points: DataFrame, noise: Sequence[float]) -> DataFrame:
    """Medians and interquartile ranges, read off each coordinate's histogram in steps of its noise."""
    dims = len(noise)
    step = F.lit(list(noise))[F.col("dim")]
    coordinates = points.select("scope", F.posexplode("point").alias("dim", "value"))
    histogram = coordinates.groupBy(
        "scope", "dim", (F.rint(F.col("value") / step) * step).alias("value")
    ).count()
    coordinate = Window.partitionBy("scope", "dim")
    reached = F.sum("count").over(coordinate.orderBy("value")) / F.sum("count").over(
        coordinate
    )
    low, median, high = (
        F.min(F.when(F.col("reached") >= share, F.col("value")))
        for share in (0.25, 0.5, 0.75)
    )
    variance = F.pow((high - low) / _IQR_PER_SIGMA, 2) + step * step
    axis = F.struct("dim", median.alias("median"), variance.alias("variance")).alias(
        "axis"
    )
    scopes = (
        histogram.withColumn("reached", reached)
        .groupBy("scope", "dim")
        .agg(axis)
        .groupBy("scope")
    )
    axes = F.sort_array(F.collect_list("axis"))
    precision = [
        1 / axes[i]["variance"] if i == j else F.lit(0.0)
        for i in range(dims)
        for j in range(dims)
    ]
    parts = {
        "center": axes["median"],
        "precision": F.array(*precision),
        "log_det": F.lit(float("inf")),
    }
    return scopes.agg(
        F.struct(*[part.alias(name) for name, part in parts.items()]).alias("model")
    )


class _ConcentrationStep:
    """Turns points joined with their scope's ``model`` into the next models, each with its ``gain`` in ``log_det``."""

    def __init__(self, noise: Sequence[float], support: float) -> None:
        dims, point = len(noise), F.col("point")
        moments = {f"m{i}": point[i] for i in range(dims)} | {
            f"m{i}_{j}": point[i] * point[j] for i, j in _upper_triangle_indices(dims)
        }
        distance = F.greatest(squared_distance(point, F.col("model"), dims), F.lit(0.0))
        self._band = F.floor(F.log1p(distance) * _BINS_PER_LOG_UNIT).alias("band")
        self._sums = [F.sum(moment).alias(name) for name, moment in moments.items()]

        scope = Window.partitionBy("scope")
        nearer = F.sum("points").over(scope.orderBy("band")) - F.col("points")
        missing = F.ceil(F.sum("points").over(scope) * support) - nearer
        self._share = F.least(missing / F.col("points"), F.lit(1.0))
        in_core = F.sum(F.col("share") * F.col("points"))
        self._means = [
            (F.sum(F.col("share") * F.col(name)) / in_core).alias(name)
            for name in moments
        ]

        widening = _consistency_factor(dims, support)
        covariance = [
            (F.col(f"m{min(i, j)}_{max(i, j)}") - F.col(f"m{i}") * F.col(f"m{j}"))
            * widening
            + (i == j) * noise[i] ** 2
            for i in range(dims)
            for j in range(dims)
        ]
        self._center = F.array(*[f"m{i}" for i in range(dims)]).alias("center")
        self._inverse = _invert_matrix(F.array(*covariance), dims).alias("inverse")

    def __call__(self, points: DataFrame) -> DataFrame:
        bands = points.groupBy(
            "scope", F.col("model.log_det").alias("before"), self._band
        )
        bands = bands.agg(F.count("*").alias("points"), *self._sums).withColumn(
            "share", self._share
        )
        cores = (
            bands.where(F.col("share") > 0).groupBy("scope", "before").agg(*self._means)
        )
        return cores.select("scope", "before", self._center, self._inverse).select(
            "scope",
            F.struct("center", "inverse.precision", "inverse.log_det").alias("model"),
            (F.col("before") - F.col("inverse.log_det")).alias("gain"),
        )


def _invert_matrix(matrix: Column, dims: int) -> Column:
    """The inverse of a positive definite matrix as ``precision``, and its ``log_det``, by Gauss-Jordan elimination."""

    def eliminate(state: Column, k: Column) -> Column:
        cells = state["precision"]
        pivot = cells[k * dims + k]

        def update(value: Column, index: Column) -> Column:
            row = F.floor(index / dims).cast("int")
            column = index % dims
            return (
                F.when((row == k) & (column == k), 1 / pivot)
                .when(row == k, value / pivot)
                .when(column == k, -value / pivot)
                .otherwise(
                    value - cells[row * dims + k] * cells[k * dims + column] / pivot
                )
            )

        log_det = state["log_det"] + F.log(pivot)
        return F.struct(
            F.transform(cells, update).alias("precision"), log_det.alias("log_det")
        )

    start = F.struct(matrix.alias("precision"), F.lit(0.0).alias("log_det"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(dims - 1)), start, eliminate)


def _upper_triangle_indices(dims: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dims), 2))


def _consistency_factor(dims: int, support: float) -> float:
    """How much narrower the core of normal data is than all of it, by Wilson and Hilferty's chi-square formula."""
    if support >= 1:
        return 1.0
    variance = 2 / (9 * dims)
    wider_variance = 2 / (9 * (dims + 2))
    radius = dims * (1 - variance + NormalDist().inv_cdf(support) * sqrt(variance)) ** 3
    return support / NormalDist(1 - wider_variance, sqrt(wider_variance)).cdf(
        (radius / (dims + 2)) ** (1 / 3)
    )
