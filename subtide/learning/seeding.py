"""Select initial centres for k-means.

Several trials are seeded with k-means++ and refined with Lloyd iterations, sharing each pass over the full
dataset. Successive halving drops the worse half every few iterations until one trial remains. Each pass is
a single aggregation, and only the trials' centres are collected to the driver.
"""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, expr, from_json, lit, min_by, posexplode

from subtide.operators.frames import aggregate

NUM_TRIALS = 16
ITERATIONS_PER_HALVING = 2

# Round for determinism: the low-order bits of a floating-point sum depend on task completion order.
ROUNDING_DIGITS = 9

Centres = list[list[float]]


def init_centres(
    df: DataFrame, key: str, coordinates: Sequence[str], k: int
) -> Centres:
    """Return up to `k` deterministic initial centres for the standardised points in `df`, in ascending order."""
    trials: list[Centres] = [[] for _ in range(NUM_TRIALS)]
    for _ in range(k):
        trials = _sample_next_centres(df, key, coordinates, trials)
    while len(trials) > 1:
        for _ in range(ITERATIONS_PER_HALVING):
            trials = _update_centres(df, coordinates, trials)
        trials = trials[: len(trials) // 2]
    return trials[0]


def _with_squared_distances(
    df: DataFrame, coordinates: Sequence[str], trials: Sequence[Centres]
) -> DataFrame:
    """Explode to one row per point and `trial`, with squared distances to that trial's `centres` in `squares`."""
    all_centres = from_json(lit(json.dumps(trials)), "array<array<array<double>>>")
    squared_distances = [
        " + ".join(
            f"pow({name} - get(centres, {centre_index})[{i}], 2)"
            for i, name in enumerate(coordinates)
        )
        for centre_index in range(max(1, *map(len, trials)))
    ]
    exploded_df = df.select("*", posexplode(all_centres).alias("trial", "centres"))
    return exploded_df.withColumn(
        "squares", expr(f"array({', '.join(squared_distances)})")
    )


def _sample_next_centres(
    df: DataFrame, key: str, coordinates: Sequence[str], trials: Sequence[Centres]
) -> list[Centres]:
    """Sample one more centre per trial, weighting points by squared distance to the nearest existing centre.

    Weighted sampling picks the smallest of exponentially distributed scores derived from a hash of the key,
    so the result is independent of row order and partitioning.
    """
    uniform_sql = (
        f"(shiftrightunsigned(xxhash64({key}, trial, size(centres)), 11) + 1) / {2**53}"
    )
    # Existing centres get a null score and are never selected. If every point is a centre, none is added.
    score = expr(f"try_divide(-ln({uniform_sql}), coalesce(array_min(squares), 1))")
    scored_df = _with_squared_distances(df, coordinates, trials).withColumn(
        "wait", score
    )
    sampled_point = array(*[min_by(name, "wait") for name in coordinates])
    samples = sorted(aggregate(scored_df, ["trial"], point=sampled_point).collect())
    return [
        trials[trial] if None in point else [*trials[trial], point]
        for trial, point in samples
    ]


def _update_centres(
    df: DataFrame, coordinates: Sequence[str], trials: Sequence[Centres]
) -> list[Centres]:
    """Recompute each trial's cluster means and sort trials by ascending within-cluster sum of squares."""
    clusters_df = aggregate(
        _with_squared_distances(df, coordinates, trials),
        ["trial", expr("array_position(squares, array_min(squares))")],
        size="count(*)",
        mean=array(*[F.round(avg(name), ROUNDING_DIGITS) for name in coordinates]),
    )
    by_trial = defaultdict(list)
    for cluster in clusters_df.collect():
        by_trial[cluster.trial].append((cluster.mean, cluster.size))

    def between_cluster_ss(clustering: list[tuple[list[float], int]]) -> float:
        """Return the between-cluster sum of squares. The total is fixed, so higher values mean tighter clusters."""
        return sum(size * value**2 for mean, size in clustering for value in mean)

    clusterings = sorted(
        (sorted(by_trial[trial]) for trial in sorted(by_trial)),
        key=between_cluster_ss,
        reverse=True,
    )
    return [[mean for mean, _ in clustering] for clustering in clusterings]
