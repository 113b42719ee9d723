"""Acceptance limits of a sensor type from its temperature distribution.

A healthy reading of a type is normal with mean ``mu`` and deviation
``sigma``; the accepted range runs from its 1% to its 99% quantile.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 99% quantile of the standard normal distribution (2.3263478740408408).
Z_99 = NormalDist().inv_cdf(0.99)


def lower_limit(mu: Column, sigma: Column, z: float = Z_99) -> Column:
    return mu - F.lit(z) * sigma


def upper_limit(mu: Column, sigma: Column, z: float = Z_99) -> Column:
    return mu + F.lit(z) * sigma


def acceptance_limits(sensor_types: DataFrame) -> DataFrame:
    """One row per sensor type: ``st_id, min_accept_temp, max_accept_temp``.

    A null mean or deviation gives null limits.
    """
    mu, sigma = F.col("mu"), F.col("sigma")
    return sensor_types.select(
        "st_id",
        lower_limit(mu, sigma).alias("min_accept_temp"),
        upper_limit(mu, sigma).alias("max_accept_temp"),
    )
