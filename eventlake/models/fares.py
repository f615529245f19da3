"""Estimate trip fares from distance."""

from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count, floor, log2, percentile_approx, when

from eventlake.analytics.trips import is_finite_positive

BINS_PER_DOUBLING = 2

# Bins with fewer trips are pooled, because their median fare could be an outlier.
MIN_TRIPS_PER_POOL = 5

# Fallback estimate when there are no valid fares to train on.
DEFAULT_FARE = 1.0


def estimate_fares(trips: DataFrame) -> DataFrame:
    """Return the trips with a finite, positive distance, with an ``estimated_fare`` added.

    The estimate interpolates between the median distance and fare of each distance bin. Medians are
    robust to outliers, and a piecewise curve captures flat fares for long trips, which a linear fit
    would not.
    """
    valid_trips = trips.filter(is_finite_positive("trip_distance"))
    points = fit_fare_curve(valid_trips.filter(is_finite_positive("fare_amount")))
    return valid_trips.withColumn(
        "estimated_fare", _interpolate(col("trip_distance"), points)
    )


def fit_fare_curve(trips: DataFrame) -> list[tuple[float, float]]:
    """Return the (distance, fare) points of the fare curve.

    The number of points is bounded because bins are logarithmic and floats span 277 powers of two.
    """
    distance = col("trip_distance").cast("double")
    distance_bin = floor(log2(distance) * BINS_PER_DOUBLING).alias("band")
    bin_stats = trips.groupBy(distance_bin).agg(
        count("*").alias("trips"),
        percentile_approx(distance, 0.5).alias("distance"),
        percentile_approx("fare_amount", 0.5).alias("fare"),
    )
    points = [
        (_weighted_median(pool, "distance"), _weighted_median(pool, "fare"))
        for pool in _pool_bins(sorted(bin_stats.collect()))
    ]
    return points or [(0.0, DEFAULT_FARE)]


def _pool_bins(bins: list[Row]) -> list[list[Row]]:
    """Group adjacent bins into pools of at least ``MIN_TRIPS_PER_POOL`` trips.

    Leftover bins are merged into the last pool, or form the only pool if there is none.
    """
    pools, current_pool = [], []
    for bin_row in bins:
        current_pool.append(bin_row)
        if sum(row.trips for row in current_pool) >= MIN_TRIPS_PER_POOL:
            pools.append(current_pool)
            current_pool = []
    if current_pool:
        pools[-1:] = [[*(pools[-1] if pools else []), *current_pool]]
    return pools


def _weighted_median(bins: list[Row], column: str) -> float:
    values = [row[column] for row in bins]
    weights = [row.trips for row in bins]
    return float(np.quantile(values, 0.5, weights=weights, method="inverted_cdf"))


def _interpolate(x: Column, points: list[tuple[float, float]]) -> Column:
    """Interpolate linearly between ``points``, using the endpoint values outside their range."""
    curve = when(x <= points[0][0], points[0][1])
    for (x0, y0), (x1, y1) in pairwise(points):
        fraction = (x.cast("double") - x0) / (x1 - x0)
        curve = curve.when(x <= x1, (1 - fraction) * y0 + fraction * y1)
    return curve.otherwise(points[-1][1])
