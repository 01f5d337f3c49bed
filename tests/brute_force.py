"""In-memory reference implementations of the clustering logic, used to verify Spark results."""

import hashlib
from collections import Counter
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq

OUTLIER_THRESHOLD = 1420


@dataclass
class TrackVectors:
    """The valid feature vectors in a data directory, sorted by track id."""

    ids: np.ndarray
    batches: np.ndarray
    vectors: np.ndarray
    subsets: np.ndarray
    genres: np.ndarray

    @classmethod
    def read(cls, data_dir):
        table = pq.read_table(f"{data_dir}/track_features.parquet").sort_by("track_id")
        labels = {
            row["track_id"]: (row["subset"], row["genre_top"])
            for row in pq.read_table(f"{data_dir}/tracks.parquet").to_pylist()
        }
        valid_rows = []
        for row in table.to_pylist():
            track_id = row["track_id"]
            vector = np.array(row["features"] or [], float)
            if len(vector) == 208 and np.isfinite(vector).all():
                valid_rows.append(
                    (
                        track_id,
                        row["batch_no"],
                        vector,
                        *labels.get(track_id, [None] * 2),
                    )
                )
        return cls(*map(np.array, zip(*valid_rows, strict=True)))

    def first(self, count, *keys, by_batch=True):
        """Return the row indices of the first ``count`` tracks in the hash order seeded by ``keys``."""
        order = sorted(
            range(len(self.ids)),
            key=lambda row: (by_batch * self.batches[row], draw(*keys, self.ids[row])),
        )
        return order[:count]

    def seeds(self, count=16):
        return self.vectors[self.first(count)]


def draw(*keys):
    return hashlib.md5(":".join(map(str, (42, *keys))).encode()).hexdigest()


def distances(a, b):
    return np.array([np.linalg.norm(a - point, axis=1) for point in b]).T


def nearest(vectors, centroids):
    distance_matrix = distances(vectors, centroids)
    return distance_matrix.argmin(axis=1), distance_matrix.min(axis=1)


def means(vectors, labels):
    return np.array(
        [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def distances_to_cluster_mean(vectors, labels):
    assigned_centroids = means(vectors, labels)[
        np.unique(labels, return_inverse=True)[1]
    ]
    return np.linalg.norm(vectors - assigned_centroids, axis=1)


def squared_error(vectors, labels):
    return (distances_to_cluster_mean(vectors, labels) ** 2).sum()


def nearest_centroid_agreement(vectors, labels):
    return np.mean(
        np.unique(labels)[nearest(vectors, means(vectors, labels))[0]] == labels
    )


def standardize_informative_features(vectors):
    features = np.delete(vectors, [*range(96, 108), *range(180, 192)], axis=1)
    has_variance = np.ptp(features, axis=0) > 0
    return (features - features.mean(axis=0)) / np.where(
        has_variance, features.std(axis=0), np.inf
    )


def compute_silhouettes(vectors, labels, distance_matrix=None):
    distance_matrix = (
        distances(vectors, vectors) if distance_matrix is None else distance_matrix
    )
    scores = []
    for row, label in zip(distance_matrix, labels, strict=True):
        intra_dists = row[labels == label]
        inter_means = [row[labels == other].mean() for other in set(labels) - {label}]
        a = intra_dists.sum() / max(len(intra_dists) - 1, 1)
        b = min(inter_means, default=0)
        scores.append(
            (b - a) / max(a, b)
            if len(intra_dists) > 1 and inter_means and max(a, b) > 0
            else 0
        )
    return np.array(scores)


def compute_ward_errors(vectors):
    """Return the total squared error of exact Ward clustering for each k, using Lance-Williams."""
    costs = distances(vectors, vectors) ** 2 / 2
    sizes = np.ones(len(vectors))
    np.fill_diagonal(costs, np.inf)
    errors = {len(vectors): 0.0}
    for k in range(len(vectors) - 1, 0, -1):
        i, j = np.unravel_index(costs.argmin(), costs.shape)
        errors[k] = errors[k + 1] + costs[i, j]
        merged = (
            (sizes[i] + sizes) * costs[i]
            + (sizes[j] + sizes) * costs[j]
            - sizes * costs[i, j]
        )
        costs[i] = costs[:, i] = merged / (sizes[i] + sizes[j] + sizes)
        costs[j] = costs[:, j] = np.inf
        sizes[i] += sizes[j]
    return errors


def merge_closest_clusters(vectors, labels, k):
    labels = labels.copy()
    while len(set(labels)) > k:
        centroids = dict(zip(np.unique(labels), means(vectors, labels), strict=True))
        i, j = min(
            combinations(centroids, 2),
            key=lambda p: np.linalg.norm(centroids[p[0]] - centroids[p[1]]),
        )
        labels[labels == j] = i
    return np.unique(labels, return_inverse=True)[1]


def simulate_exemplar_counts(tracks, batch_masks, by_batch):
    """Count the (cluster, row) exemplars left after all batches, each given as a mask of new rows."""
    exemplars = [tracks.first(10, cluster, by_batch=by_batch) for cluster in range(16)]
    for batch_mask in batch_masks:
        distance_matrix = distances(
            tracks.vectors,
            [tracks.vectors[sorted(rows)].mean(axis=0) for rows in exemplars],
        )
        for cluster, centroid_dists in enumerate(distance_matrix.T):
            new_rows = list(
                np.flatnonzero(batch_mask & (distance_matrix.argmin(axis=1) == cluster))
            )
            if new_rows:
                new_rows.sort(key=lambda row: (tracks.batches[row], row))
                candidates = sorted(
                    (round(centroid_dists[row], 6), row)
                    for row in exemplars[cluster] + new_rows[:-1]
                )
                exemplars[cluster] = [new_rows[-1], *(row for _, row in candidates[:9])]
    return Counter(
        (cluster, row) for cluster, rows in enumerate(exemplars) for row in rows
    )
