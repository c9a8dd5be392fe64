"""Brute-force NumPy reference implementations of the algorithms that cannot be expressed in SQL."""

from itertools import combinations

import numpy as np


def standardize(values) -> np.ndarray:
    x = np.asarray(values, float)
    return (x - x.mean(axis=0)) / np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), 1)


def r_squared(actual, predicted) -> float:
    return 1 - np.mean((actual - predicted) ** 2) / np.var(actual)


def f1(actual, predicted) -> float:
    return 2 * np.sum(actual * predicted) / (np.sum(actual) + np.sum(predicted))


def auc(actual, scores) -> float:
    actual = np.asarray(actual)
    scores = np.asarray(scores)
    return (np.sign(scores[actual == 1, None] - scores[actual == 0]).mean() + 1) / 2


def select_k_best(x: np.ndarray, y: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` features by ANOVA F-score.

    With two classes, this is equivalent to ranking by squared correlation with the label.
    """
    return np.sort(np.argsort(-np.abs(standardize(x).T @ (y - y.mean())))[:k])


def logistic(x: np.ndarray, y: np.ndarray, c: float) -> np.ndarray:
    """Fit L2-regularised logistic regression and return the weights followed by the intercept."""
    x, penalty = np.column_stack([x, np.ones(len(x))]), np.diag(
        [*np.ones(x.shape[1]), 0]
    )
    weights = np.zeros(x.shape[1])
    for _ in range(80):
        p = (1 + np.tanh(x @ weights / 2)) / 2
        weights -= (
            np.linalg.solve(
                c * (x.T * p * (1 - p)) @ x + penalty,
                c * x.T @ (p - y) + penalty @ weights,
            )
            / 2
        )
    return weights


def fit_ridge(x: np.ndarray, y: np.ndarray, alpha: float) -> np.ndarray:
    """Fit ridge regression on centred features and return the minimum-norm weights followed by the intercept."""
    augmented = np.vstack([x, np.sqrt(alpha) * np.eye(x.shape[1])])
    return np.r_[
        np.linalg.lstsq(augmented, np.r_[y - y.mean(), np.zeros(x.shape[1])])[0],
        y.mean(),
    ]


def distances(x: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(
        sum((x[:, [axis]] - others[:, axis]) ** 2 for axis in range(x.shape[1]))
    )


def svm_margins(x: np.ndarray, y: np.ndarray, gamma: float, c: float) -> np.ndarray:
    """Return the training margins of an exact RBF-kernel SVM, solved by SMO with maximal violating pair selection."""
    kernel = np.exp(-gamma * distances(x, x) ** 2)
    sign = 2.0 * y - 1
    lower = np.minimum(sign * c, 0)
    upper = np.maximum(sign * c, 0)
    weights = np.zeros(len(x))
    while True:
        gradient = sign - kernel @ weights
        i = np.where(weights < upper, gradient, -np.inf).argmax()
        j = np.where(weights > lower, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-3:
            return kernel @ weights + (gradient[i] + gradient[j]) / 2
        unclipped_step = (gradient[i] - gradient[j]) / (2 - 2 * kernel[i, j] + 1e-12)
        weights[[i, j]] += np.array([1, -1]) * min(
            unclipped_step, upper[i] - weights[i], weights[j] - lower[j]
        )


def cluster_means(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array([x[labels == label].mean(axis=0) for label in np.unique(labels)])


def inertia(x: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        len(x[labels == label]) * x[labels == label].var(axis=0).sum()
        for label in np.unique(labels)
    )


def best_kmeans_inertia(x: np.ndarray, k: int, restarts: int) -> float:
    """Return the lowest inertia across ``restarts`` converged k-means++ runs."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(restarts):
        centroids = x[[rng.integers(len(x))]]
        while len(centroids) < k:
            squared_distances = distances(x, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(x, p=squared_distances / squared_distances.sum()),
                ]
            )
        previous = centroids + 1
        while (
            previous.shape == centroids.shape
            and ((centroids - previous) ** 2).sum() > 1e-5
        ):
            labels = (x @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)
            previous = centroids
            centroids = cluster_means(x, labels)
        inertias.append(inertia(x, labels))
    return min(inertias)


def silhouettes(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the exact silhouette coefficient of each row, computed from all pairwise distances."""
    membership = np.asarray(labels)[:, None] == np.unique(labels)
    sizes = membership.sum(axis=0)
    distance_sums = np.vstack(
        [
            distances(x[start : start + 64], x) @ membership
            for start in range(0, len(x), 64)
        ]
    )
    intra = distance_sums[membership] / np.maximum(membership @ sizes - 1, 1)
    inter = np.where(membership, np.inf, distance_sums / sizes).min(axis=1)
    return (
        (inter - intra)
        / np.maximum(np.maximum(intra, inter), 1e-300)
        * (membership @ sizes > 1)
    )


def ward_distance(a: np.ndarray, b: np.ndarray) -> float:
    return np.sqrt(2 * len(a) * len(b) / (len(a) + len(b))) * np.linalg.norm(
        a.mean(axis=0) - b.mean(axis=0)
    )


def ward_step(x: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Merge the two closest clusters by Ward distance and return the merge height and the new labels."""
    height, a, b = min(
        (ward_distance(x[labels == a], x[labels == b]), a, b)
        for a, b in combinations(set(labels), 2)
    )
    return height, np.where(labels == b, a, labels)


def ward_cut(x: np.ndarray, height: float) -> np.ndarray:
    """Return the cluster labels from cutting the exact Ward dendrogram at ``height``.

    Merges reciprocal nearest neighbours until no pair of clusters is within ``height``.
    """
    labels = np.unique(x, axis=0, return_inverse=True)[1]
    while True:
        sizes = np.bincount(labels)
        means = cluster_means(x, labels)
        heights = np.sqrt(2 / (1 / sizes + 1 / sizes[:, None])) * distances(
            means, means
        ) + np.diag(sizes * np.inf)
        nearest = heights.argmin(axis=1)
        ids = np.arange(len(sizes))
        merge_mask = (nearest[nearest] == ids) & (heights.min(axis=1) <= height)
        if not merge_mask.any():
            return labels
        labels = np.unique(
            np.where(merge_mask, np.minimum(ids, nearest), ids), return_inverse=True
        )[1][labels]


def is_same_partition(a, b) -> bool:
    return len(set(a)) == len(set(b)) == len(set(zip(a, b)))


def principal_axes(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first two sign-normalised principal axes of centred data and their explained variance ratios."""
    _, singular, axes = np.linalg.svd(x, full_matrices=False)
    return (
        np.array([axis * np.sign(max(axis, key=abs)) for axis in axes[:2]]),
        singular[:2] ** 2 / (singular**2).sum(),
    )
