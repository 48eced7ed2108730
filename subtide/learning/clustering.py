"""Deterministic k-means using one aggregation per pass over the data.

Spark ML's `KMeans` samples its initial centres per partition, so results depend on input partitioning,
and it doesn't accept custom initial centres. It also needs dozens of passes for every restart.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    expr,
    struct,
)

from subtide.learning.seeding import init_centres
from subtide.operators.frames import aggregate

MAX_ITERATIONS = 100

# Converged when at most this fraction of points is closer to another centre than to their assigned one.
MAX_MISASSIGNED_FRACTION = 0.005

# Distances below this threshold are treated as floating-point error.
DUPLICATE_POINT_TOLERANCE = 1e-12

Point = Sequence[float]


@dataclass(frozen=True)
class Clustering:
    """A k-means model over `coordinates`. Points are assigned to the nearest anchor; `centres` are cluster means."""

    coordinates: Sequence[str]
    anchors: Sequence[Point] = ()
    centres: Sequence[Point] = ()
    sizes: Sequence[int] = ()

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each point's zero-based `cluster` index and its Euclidean `distance` to the cluster centre."""
        assigned_df = df.withColumn("cluster", self._nearest(self.anchors))
        return assigned_df.withColumn(
            "distance", self._distances(self.centres)[col("cluster")]
        )

    def regroup(
        self, df: DataFrame, anchors: Sequence[Point]
    ) -> tuple["Clustering", int]:
        """Assign points to new `anchors` and return the non-empty clusters and the number of reassigned points."""
        assigned_df = df.withColumns(
            {"cluster": self._nearest(anchors), "before": self._nearest(self.anchors)}
        )
        clusters_df = aggregate(
            assigned_df,
            ["cluster"],
            centre=array(*map(avg, self.coordinates)),
            size="count(*)",
            arrivals="count_if(NOT cluster <=> before)",
        )
        cluster_ids, centres, sizes, reassigned_counts = zip(
            *sorted(clusters_df.collect())
        )
        return Clustering(
            self.coordinates, [anchors[i] for i in cluster_ids], centres, sizes
        ), sum(reassigned_counts)

    def worst_served(self, df: DataFrame) -> Point | None:
        """Return the point farthest from its nearest centre, or None if every point coincides with a centre."""
        min_distance = array_min(self._distances(self.centres))
        distance, *point = df.select(
            F.max(struct(min_distance, *self.coordinates))
        ).first()[0]
        return point if distance > DUPLICATE_POINT_TOLERANCE else None

    def _distances(self, centres: Sequence[Point]) -> Column:
        """Return an array column of Euclidean distances to each of `centres`."""

        def distance_to(centre: Point) -> Column:
            squared_diffs = (
                f"pow({name} - ({value!r}D), 2)"
                for name, value in zip(self.coordinates, centre)
            )
            return expr(f"sqrt({' + '.join(squared_diffs)})")

        return array(*map(distance_to, centres)).cast("array<double>")

    def _nearest(self, centres: Sequence[Point]) -> Column:
        """Return the index of the nearest of `centres`, breaking ties by lowest index."""
        distances = self._distances(centres)
        return (array_position(distances, array_min(distances)) - 1).cast("int")


def k_means(
    df: DataFrame, key: str, coordinates: Sequence[str], num_points: int, k: int
) -> Clustering:
    """Group standardised points into `k` clusters, or one per distinct point if there are fewer than `k`."""
    clustering = Clustering(coordinates)
    if not num_points:
        return clustering
    anchors = init_centres(df, key, coordinates, k)
    for _ in range(MAX_ITERATIONS):
        next_clustering, num_reassigned = clustering.regroup(df, anchors)
        if num_reassigned <= MAX_MISASSIGNED_FRACTION * num_points and len(
            anchors
        ) == len(clustering.centres):
            return clustering
        clustering = next_clustering
        anchors = next_clustering.centres
        if len(anchors) < k and (farthest_point := clustering.worst_served(df)):
            anchors = [*anchors, farthest_point]
    raise ArithmeticError(f"the clusters did not settle in {MAX_ITERATIONS} passes")
