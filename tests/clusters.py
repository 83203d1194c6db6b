"""Brute-force k-means helpers for validating segmentation results."""

import numpy as np


def z_scores(values, like=None):
    """Standardise by the mean and sample standard deviation of ``like`` (default: ``values``)."""
    values = np.asarray(values, dtype=float)
    like = values if like is None else np.asarray(like, dtype=float)
    has_variance = like.min(axis=0) < like.max(axis=0)
    stddevs = like.std(axis=0, ddof=1) if len(like) > 1 else np.ones(like.shape[1])
    return np.where(
        has_variance,
        (values - like.mean(axis=0)) / np.where(has_variance, stddevs, 1),
        0.0,
    )


def rfm_matrix(rows):
    """Return the rows' recency, frequency and monetary values as a matrix."""
    return np.array(
        [[row.recency, row.frequency, row.monetary] for row in rows], dtype=float
    )


def compute_centroids(points, labels):
    """Return the centroid of each cluster, keyed by label."""
    labels = np.asarray(labels)
    return {
        int(label): points[labels == label].mean(axis=0) for label in np.unique(labels)
    }


def nearest(points, centroids):
    """Return each point's nearest centroid label (lowest on ties) and squared distance."""
    labels = sorted(centroids)
    sq_distances = np.stack(
        [((points - centroids[label]) ** 2).sum(axis=1) for label in labels], axis=1
    )
    return np.array(labels)[sq_distances.argmin(axis=1)], sq_distances.min(axis=1)


def compute_inertia(points, labels):
    """Return the sum of squared distances from each point to its cluster's centroid."""
    centroids = compute_centroids(points, labels)
    return sum(
        ((point - centroids[label]) ** 2).sum() for point, label in zip(points, labels)
    )


def assert_valid_clustering(points, labels, k=4, min_agreement=0.95):
    """Assert that ``labels`` is a valid k-means assignment.

    Identical points must share a label, as many of the ``k`` labels as possible must be used, and
    at least ``min_agreement`` of the points must be assigned to their nearest centroid.
    """
    distinct_points = {tuple(point) for point in points}
    assert len({(*point, label) for point, label in zip(points, labels)}) == len(
        distinct_points
    )
    assert set(labels) <= set(range(k))
    assert len(set(labels)) == min(k, len(distinct_points))
    nearest_labels, _ = nearest(points, compute_centroids(points, labels))
    assert (nearest_labels == np.asarray(labels)).mean() >= min_agreement
