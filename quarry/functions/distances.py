"""Distance expressions between an array<double> column and a fixed centre.

All of them are built-in higher-order array functions, so they run inside the
JVM on every executor; centres travel as small array literals inside the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Distance names accepted by the k-means jobs.
EUCLIDEAN = "euclidean"
MANHATTAN = "manhattan"
CHEBYSHEV = "chebyshev"
SQUARED_EUCLIDEAN = "squared_euclidean"
DISTANCES = (EUCLIDEAN, MANHATTAN, CHEBYSHEV)


def center_literal(center: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in center])


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def squared_euclidean(features: Column, center: Sequence[float]) -> Column:
    """Sum of squared component differences."""
    return _sum(F.zip_with(features, center_literal(center), lambda a, b: (a - b) * (a - b)))


def euclidean(features: Column, center: Sequence[float]) -> Column:
    return F.sqrt(squared_euclidean(features, center))


def manhattan(features: Column, center: Sequence[float]) -> Column:
    """Sum of absolute component differences."""
    return _sum(F.zip_with(features, center_literal(center), lambda a, b: F.abs(a - b)))


def chebyshev(features: Column, center: Sequence[float]) -> Column:
    """Largest absolute component difference."""
    return F.array_max(F.zip_with(features, center_literal(center), lambda a, b: F.abs(a - b)))


def distance(features: Column, center: Sequence[float], name: str) -> Column:
    """Distance by name. Euclidean ranks rows like its square, which is cheaper."""
    if name == EUCLIDEAN:
        return euclidean(features, center)
    if name == SQUARED_EUCLIDEAN:
        return squared_euclidean(features, center)
    if name == MANHATTAN:
        return manhattan(features, center)
    if name == CHEBYSHEV:
        return chebyshev(features, center)
    raise ValueError(f"unknown distance {name!r}; expected one of {DISTANCES}")


def ranking_distance(features: Column, center: Sequence[float], name: str) -> Column:
    """A monotone stand-in for ``distance`` used only to pick the nearest centre."""
    if name == EUCLIDEAN:
        return squared_euclidean(features, center)
    return distance(features, center, name)


def nearest_center(features: Column, centers: Sequence[Sequence[float]], name: str) -> Column:
    """Index of the nearest centre; on equal distance the lowest index wins.

    ``array_min`` over (distance, index) structs compares the distance first and
    the index second, which is exactly the tie rule.
    """
    if not centers:
        raise ValueError("at least one centre is needed")
    candidates = [
        F.struct(ranking_distance(features, c, name).alias("d"), F.lit(j).alias("j"))
        for j, c in enumerate(centers)
    ]
    return F.array_min(F.array(*candidates))["j"].cast("int")
