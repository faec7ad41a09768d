"""Synthetic test data and brute-force reference implementations that follow the definitions directly.

A point is a tuple `(point_id, x, y)`.
"""

import math
from collections import Counter

import numpy as np

from outskirts.sources.scratch import checkpoint

POINT_SCHEMA = "point_id bigint, x double, y double"
ITEM_SCHEMA = "seq bigint, item bigint"


def make_df(spark, rows, schema=POINT_SCHEMA, n_partitions=3):
    """Build a multi-partition DataFrame, checkpointed so Spark can read it without Python workers."""
    return checkpoint(spark.createDataFrame(rows, schema).coalesce(n_partitions))


def collect_sorted(df, *columns):
    """Collect the rows as a sorted list of tuples."""
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()))


def with_ids(coordinates, seed=0):
    """Build points with shuffled, non-contiguous ids that include both signs and exceed 32 bits."""
    ids = (
        np.random.default_rng(seed).permutation(len(coordinates))
        - len(coordinates) // 3
    ) * 1_000_000_007
    return [
        (int(point_id), float(x), float(y))
        for point_id, (x, y) in zip(ids, coordinates)
    ]


def make_edge_case_points(seed=0, n=100):
    """Generate about 6n points: origin duplicates, two dense blobs, a grid with distance ties, noise and outliers."""
    rng = np.random.default_rng(seed)
    parts = [
        np.zeros((2 * n, 2)),
        rng.normal((20, 3), 0.3, (n, 2)),
        rng.normal((25, 3), 0.4, (n, 2)),
        rng.integers(-12, 13, (n, 2)),
        rng.uniform(-60, 60, (n, 2)),
        [(-0.0, 0.0), (3, 4), (1e9, -1e9), (1e9, -1e9 + 5), (-4000, 17)],
    ]
    return with_ids(np.concatenate(parts), seed)


def squared_distances(left, right):
    a, b = (
        np.array([point[-2:] for point in points], float).reshape(-1, 2)
        for points in (left, right)
    )
    dx = a[:, None, 0] - b[:, 0]
    dy = a[:, None, 1] - b[:, 1]
    return dx * dx + dy * dy


def neighbor_counts(points, d, candidates=None):
    """Map each point id to the number of `candidates` (default: `points`) within distance `d`."""
    is_neighbor = (
        squared_distances(points, points if candidates is None else candidates) <= d * d
    )
    return {point[0]: int(n) for point, n in zip(points, is_neighbor.sum(axis=1))}


def outliers(points, d, m):
    return {point_id: n for point_id, n in neighbor_counts(points, d).items() if n <= m}


def squared_knn_distances(points, m):
    """Return each point's squared distance to its `m`-th nearest neighbor, excluding itself."""
    return np.partition(squared_distances(points, points), m, axis=1)[:, m]


def knn_distances(points, m):
    return np.sqrt(squared_knn_distances(points, m))


def local_outlier_scores(points, m):
    """Return each point's id, k-distance and local outlier factor, sorted by id. Undefined scores are NaN."""
    sq_k_distances = np.sort(
        squared_distances(points, list({point[1:] for point in points})), axis=1
    )[:, m]
    sq_distances = squared_distances(points, points)
    k_distances = np.sqrt(sq_k_distances)
    is_neighbor = (sq_distances <= sq_k_distances[:, None]) & ~np.eye(
        len(points), dtype=bool
    )
    mean_reach = np.maximum(np.sqrt(sq_distances), k_distances).mean(
        axis=1, where=is_neighbor
    )
    scores = (mean_reach[:, None] / np.where(mean_reach > 0, mean_reach, np.nan)).mean(
        axis=1, where=is_neighbor
    )
    return sorted(zip((point[0] for point in points), k_distances, scores))


def most_isolated(points, m, k):
    """Return the top `k` kNN outliers, ranked by squared distance since distinct squares can round to the same root."""
    ranked = sorted(zip(-squared_knn_distances(points, m), points))[:k]
    return [
        (rank, *point, math.sqrt(-neg_sq_distance))
        for rank, (neg_sq_distance, point) in enumerate(ranked, 1)
    ]


def peeled(points, d, m):
    """Remove outliers iteratively and return the id and neighbor count of each remaining point."""
    is_neighbor, remaining = squared_distances(points, points) <= d * d, np.ones(
        len(points), bool
    )
    counts = is_neighbor.sum(axis=1)
    while (to_remove := remaining & (counts <= m)).any():
        counts -= is_neighbor[to_remove].sum(axis=0)
        remaining &= ~to_remove
    return sorted(
        (point[0], n)
        for point, n, is_remaining in zip(points, counts, remaining)
        if is_remaining
    )


def clusters(points, d, m):
    """Return each inlier's id along with its cluster's minimum id and size."""
    outlier_counts = outliers(points, d, m)
    inliers = sorted(point for point in points if point[0] not in outlier_counts)
    src, dst = np.nonzero(squared_distances(inliers, inliers) <= d * d)
    labels = np.arange(len(inliers))
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
    sizes = np.bincount(labels)
    return [
        (point[0], inliers[label][0], sizes[label])
        for point, label in zip(inliers, labels)
    ]


def cell(point, d):
    side = d / (2 * math.sqrt(2))
    return math.floor(point[1] / side), math.floor(point[2] / side)


def neighborhoods(points, d):
    """Map each non-empty cell to `(size, n3, n7)`, the point counts of the cell and its 3x3 and 7x7 neighborhoods."""
    sizes = Counter(cell(point, d) for point in points)

    def count_within(i, j, steps):
        return sum(
            sizes[i + di, j + dj]
            for di in range(-steps, steps + 1)
            for dj in range(-steps, steps + 1)
        )

    return {
        (i, j): (size, count_within(i, j, 1), count_within(i, j, 3))
        for (i, j), size in sizes.items()
    }


def sure_and_uncertain(points, d, m):
    cells = neighborhoods(points, d).values()
    return sum(size for size, _, n7 in cells if n7 <= m), sum(
        size for size, n3, n7 in cells if n3 <= m < n7
    )


def farthest_first(points, k):
    """Select up to `k` centers in farthest-first order, using the smallest id to start and to break ties."""
    points = sorted(points)
    centers = points[:1]
    while centers and len(centers) < k:
        min_sq_distances = squared_distances(points, centers).min(axis=1)
        if min_sq_distances.max() == 0:
            break
        centers.append(points[min_sq_distances.argmax()])
    return centers


def coreset(points, k, n_buckets):
    buckets = (
        [point for point in points if point[0] % n_buckets == bucket_id]
        for bucket_id in range(n_buckets)
    )
    return [center for bucket in buckets for center in farthest_first(bucket, k)]


def radius(points, centers, n_ignored=0):
    """Return the covering radius of `centers`, excluding the `n_ignored` farthest points."""
    return math.sqrt(
        np.sort(squared_distances(points, centers).min(axis=1))[-1 - n_ignored]
    )


def assert_uniform(sample, population, key_func):
    """Assert that each key is sampled roughly in proportion to its frequency in the population."""
    sample_counts = Counter(map(key_func, sample))
    for key, n in Counter(map(key_func, population)).items():
        expected = len(sample) * n / len(population)
        assert abs(sample_counts[key] - expected) <= 4 + 4 * math.sqrt(expected)


def make_skewed_items(n, seed=0):
    """Generate ordered `(seq, item)` rows: a third share one item, many items occur once, `seq` gaps vary widely."""
    rng = np.random.default_rng(seed)
    items = np.where(rng.random(n) < 1 / 3, -7, rng.zipf(1.3, n) % 2**40)
    gaps = rng.choice([1, 3, 2**19, 2**41], n, p=[0.6, 0.37, 0.02, 0.01])
    return [(int(seq), int(item)) for seq, item in zip(np.cumsum(gaps) - 2**42, items)]
