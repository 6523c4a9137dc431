"""Activity segments by k-means: a small, stable stand-in for counters that change all the time.

Lloyd's iterations run over all points, as aggregations. They are seeded by k-means|| (Bahmani et
al., 2012), in the same way at every size: a few passes draw candidates, the likelier the farther
they lie from earlier ones, and those are clustered by the weight of the points nearest to them.
Hashes of the keys make the draws, so the same input always gives the same segments.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    lit,
    ln,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from annals.functions.rows import format_columns, as_struct, quoted
from annals.workspace import materialize

log = logging.getLogger(__name__)

_SEEDING_PASSES = 3
_CANDIDATES_PER_SEGMENT = 4
_NUM_INITIALIZATIONS = 10
_ITERATIONS_PER_INIT = 30
_CONVERGENCE_TOLERANCE = 0.005


@dataclass(frozen=True)
class Segmentation:
    """The result of ``segment``.

    Attributes:
        members: Per key, its ``segment`` and its ``distance`` from the segment's centre.
        centres: Per segment, its number of ``members`` and their mean point.
        converged: False if the limit on iterations was reached while the centres still moved.
    """

    members: DataFrame
    centres: DataFrame
    converged: bool


def segment(
    entities: DataFrame,
    keys: Sequence[str],
    counters: Sequence[str],
    segments: int,
    max_iterations: int = 100,
) -> Segmentation:
    """Cluster entities by ln(1 + counter), where nulls and negative counters count as 0.

    Segments are numbered from 1 by the rising mean of the first counter's coordinate. All of them
    occur if there are that many different points.
    """
    coordinates = format_columns(counters, "log1p(greatest({c}, 0)) AS {c}")
    points = materialize(entities.selectExpr(*keys, *coordinates), "segment_points")
    weights, summary, _ = _compute_cluster_stats(
        points, counters, _sample_candidate_centroids(points, keys, counters, segments)
    )
    seeds = _init_centroids(summary[weights > 0], weights[weights > 0], segments)
    centres, sizes, means, converged = _run_kmeans(
        points, counters, seeds, segments, max_iterations
    )
    if not converged:
        log.warning(
            "the segments' centres still moved after %d iterations", max_iterations
        )

    order = sorted(np.flatnonzero(sizes), key=lambda cluster: tuple(means[cluster]))
    numbers = [
        order.index(cluster) + 1 if size else 0 for cluster, size in enumerate(sizes)
    ]
    members = _assign_clusters(points, counters, centres).selectExpr(
        *keys,
        f"array({', '.join(map(str, numbers))})[_cluster] AS segment",
        f"sqrt({_squared_distances(counters, means)}[_cluster]) AS distance",
    )
    table = (
        _assign_clusters(points, counters, centres)
        .groupBy(lit(numbers)[col("_cluster")].alias("segment"))
        .agg(count("*").alias("members"), *map(expr, _exact_means(counters)))
    )
    return Segmentation(members, table, converged)


def _run_kmeans(
    points: DataFrame,
    counters: Sequence[str],
    seeds: np.ndarray,
    segments: int,
    iterations: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, bool]:
    """The centres of the last assignment, each cluster's size and mean, and if they are at rest."""
    following = seeds
    for _ in range(max(iterations, 1)):
        centres = following
        sizes, means, cost = _compute_cluster_stats(points, counters, centres)
        following = means
        if np.count_nonzero(sizes) < segments:
            assigned = _assign_clusters(points, counters, centres)
            farthest = assigned.agg(F.max(as_struct(["_cost", *counters]))).first()[0]
            if farthest and farthest["_cost"] > 1e-20:
                following = np.vstack([centres[sizes > 0], farthest[1:]])
                continue
        if (
            sizes @ ((means - centres) ** 2).sum(axis=1)
            <= _CONVERGENCE_TOLERANCE * cost
        ):
            return centres, sizes, means, True
    return centres, sizes, means, False


def _compute_cluster_stats(
    points: DataFrame, counters: Sequence[str], centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """The number and the mean of the points nearest to each centre, and their summed cost."""
    clusters = (
        _assign_clusters(points, counters, centres)
        .groupBy("_cluster")
        .agg(count("*").alias("_size"), *map(expr, _exact_means([*counters, "_cost"])))
    )
    sizes = np.zeros(len(centres))
    means = centres.copy()
    cost = 0.0
    for row in sorted(clusters.collect()):
        sizes[row["_cluster"]] = row["_size"]
        means[row["_cluster"]] = [row[counter] for counter in counters]
        cost += row["_size"] * row["_cost"]
    return sizes, means, cost


def _sample_candidate_centroids(
    points: DataFrame, keys: Sequence[str], counters: Sequence[str], segments: int
) -> np.ndarray:
    """In each pass, the points that are first in a race where speed is the cost so far."""
    candidates = np.zeros((1, len(counters)))
    for number in range(_SEEDING_PASSES):
        uniform = (shiftrightunsigned(xxhash64(lit(number), *keys), 11) + 1) / 2**53
        drawn = (
            _assign_clusters(points, counters, candidates)
            .select(try_divide(-ln(uniform), "_cost").alias("_time"), *counters)
            .orderBy(asc_nulls_last("_time"), *counters)
            .take(_CANDIDATES_PER_SEGMENT * segments)
        )
        candidates = np.unique(
            np.vstack([candidates, *(row[1:] for row in drawn)]), axis=0
        )
    return candidates


def _init_centroids(
    cells: np.ndarray, weights: np.ndarray, segments: int
) -> np.ndarray:
    if len(cells) <= segments:
        return cells if len(cells) else np.zeros((1, cells.shape[1]))

    def costs(centres: np.ndarray) -> np.ndarray:
        return ((cells[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)

    random = np.random.default_rng(0)
    candidates = []
    for _ in range(_NUM_INITIALIZATIONS):
        centres, odds = cells[:0], weights
        for _ in range(segments):
            centres = np.vstack([centres, random.choice(cells, p=odds / odds.sum())])
            odds = weights * costs(centres).min(axis=1)
        for _ in range(_ITERATIONS_PER_INIT):
            shares = np.eye(segments)[costs(centres).argmin(axis=1)].T * weights
            held = shares.sum(axis=1, keepdims=True)
            centres = np.where(held > 0, shares @ cells / np.maximum(held, 1), centres)
        candidates.append(centres)
    return min(candidates, key=lambda centres: weights @ costs(centres).min(axis=1))


def _assign_clusters(
    points: DataFrame, counters: Sequence[str], centres: np.ndarray
) -> DataFrame:
    """The points with their nearest centre, ``_cluster``, and squared distance, ``_cost``."""
    return points.selectExpr(
        "*", f"{_squared_distances(counters, centres)} AS _costs"
    ).selectExpr(
        "*",
        "array_min(_costs) AS _cost",
        "int(array_position(_costs, array_min(_costs))) - 1 AS _cluster",
    )


def _squared_distances(counters: Sequence[str], centres: np.ndarray) -> str:
    rows = (", ".join(f"{x!r}D" for x in centre) for centre in centres.tolist())
    table = ", ".join(f"array({row})" for row in rows)
    terms = (
        f"pow({quoted(counter)} - _centre[{n}], 2)"
        for n, counter in enumerate(counters)
    )
    return f"transform(array({table}), _centre -> {' + '.join(terms)})"


def _exact_means(columns: Sequence[str]) -> list[str]:
    """Means over decimals, whose sums don't depend on the order of the rows."""
    return format_columns(columns, "double(avg(CAST({c} AS DECIMAL(18, 12)))) AS {c}")
