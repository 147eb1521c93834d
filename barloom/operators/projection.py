"""Dimensionality reduction of bars using principal component analysis (PCA)."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from barloom.functions.frames import select
from barloom.functions.numeric import double, safe_divide
from barloom.functions.series import Series
from barloom.session import materialize

FEATURES = ("o", "h", "l", "c", "v", "hour", "t")
_VARIANCE_TOLERANCE = 1e-12


def standardize(series: Series) -> DataFrame:
    """Convert ``FEATURES`` to z-scores per symbol. Constant features become 0."""
    moments = {
        f"{name}_{stat}": f"{stat}({name})"
        for name in FEATURES
        for stat in ("avg", "stddev_pop")
    }
    z_scores = {
        name: f"coalesce({safe_divide(f'{name} - {name}_avg', f'{name}_stddev_pop')}, 0D)"
        for name in FEATURES
    }
    return select(
        series.with_totals(series.bars, **moments), "symbol", "ts", **z_scores
    )


def project(series: Series, n_components: int = 3) -> DataFrame:
    """Project each bar onto principal components ``pc1``, ``pc2``, ... fitted across all symbols.

    ``time_component`` is the component most strongly correlated with time, and ``time_correlation`` is that correlation.
    Spark aggregates the covariance matrix; only the 7 x 7 eigendecomposition runs on the driver.
    """
    standardized = materialize(standardize(series), "standardized")
    index_pairs = list(combinations_with_replacement(range(len(FEATURES)), 2))
    mean_products = standardized.selectExpr(
        *[f"coalesce(avg({FEATURES[i]} * {FEATURES[j]}), 0D)" for i, j in index_pairs]
    ).first()
    covariance = np.zeros((len(FEATURES), len(FEATURES)))
    for (i, j), mean_product in zip(index_pairs, mean_products):
        covariance[i, j] = covariance[j, i] = mean_product

    variances, eigenvectors = np.linalg.eigh(covariance)
    variances, axes = (
        variances[::-1][:n_components],
        eigenvectors.T[::-1][:n_components],
    )
    axes = axes * np.sign(
        np.take_along_axis(axes, abs(axes).argmax(axis=1, keepdims=True), axis=1)
    )

    time_covariances = covariance[FEATURES.index("t")]
    time_variance = time_covariances[FEATURES.index("t")]
    correlations = {
        component: axis @ time_covariances / np.sqrt(variance * time_variance)
        for component, (axis, variance) in enumerate(zip(axes, variances), start=1)
        if min(variance, time_variance) > _VARIANCE_TOLERANCE
    }
    time_component = max(
        correlations, key=lambda component: abs(correlations[component]), default=None
    )
    component_exprs = [
        " + ".join(f"{double(weight)} * {name}" for weight, name in zip(axis, FEATURES))
        for axis in axes
    ]
    return standardized.selectExpr(
        "symbol",
        "ts",
        *[
            f"{sql} AS pc{component}"
            for component, sql in enumerate(component_exprs, start=1)
        ],
        f"int({time_component or 'NULL'}) AS time_component",
        f"double({double(correlations[time_component]) if time_component else 'NULL'}) AS time_correlation",
    )
