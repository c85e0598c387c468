"""Reference implementations of the models, written for clarity, to validate the Spark results."""

import numpy as np

from retailspark.operators.folds import HISTORY_FEATURES


def standardize(train, *others):
    """Standardize with the training set's statistics, dropping features that are constant in training."""
    train, others = np.asarray(train, float), [
        np.asarray(other, float) for other in others
    ]
    non_constant = train.std(axis=0) > 1e-9
    mean = train.mean(axis=0)[non_constant]
    scale = train.std(axis=0)[non_constant]
    return [(rows[:, non_constant] - mean) / scale for rows in (train, *others)]


def ridge(train, target, test, alpha):
    """Fit ridge regression by solving the normal equations and return the test predictions."""
    train, test = standardize(train, test)
    target = np.asarray(target, float)
    weights = np.linalg.solve(
        train.T @ train + alpha * np.eye(train.shape[1]),
        train.T @ (target - target.mean()),
    )
    return target.mean() + test @ weights


def predict_lasso(train, target, test, alpha):
    """Fit lasso by coordinate descent and predict. Perfectly correlated training features share weight equally."""
    train, test = standardize(train, test)
    target = np.asarray(target, float)
    gram = train.T @ train / len(train)
    target_cov = train.T @ (target - target.mean()) / len(train)
    weights = np.zeros(len(target_cov))
    for _ in range(20_000):
        previous_weights = weights.copy()
        for index in range(len(weights)):
            unpenalized = weights[index] + target_cov[index] - gram[index] @ weights
            weights[index] = np.sign(unpenalized) * max(abs(unpenalized) - alpha, 0)
        if np.allclose(previous_weights, weights, rtol=0, atol=1e-8):
            break
    collinear = np.sign(gram) * np.isclose(np.abs(gram), 1, rtol=0, atol=1e-12)
    return target.mean() + test @ (collinear @ weights / np.abs(collinear).sum(axis=1))


def predict_balanced_logistic(train, labels, test, c):
    """Return class-balanced logistic regression probabilities, fit by damped iteratively reweighted least squares."""
    labels = np.asarray(labels)
    design = np.column_stack([train, np.ones(len(train))])
    sample_weight = c * len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([1.0] * (design.shape[1] - 1) + [0.0])
    coefs = np.zeros(design.shape[1])
    for _ in range(80):
        probs = np.exp(-np.logaddexp(0, -design @ coefs))
        hessian = penalty + design.T @ (
            design * (sample_weight * probs * (1 - probs))[:, None]
        )
        coefs -= 0.5 * np.linalg.solve(
            hessian, penalty @ coefs + design.T @ (sample_weight * (probs - labels))
        )
    return np.exp(-np.logaddexp(0, -(test @ coefs[:-1] + coefs[-1])))


def silhouette_values(points, labels):
    """Compute each point's silhouette coefficient from all pairwise distances."""
    labels = np.asarray(labels)
    values = np.zeros(len(points))
    for index, (point, label) in enumerate(zip(points, labels)):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        if (labels == label).sum() > 1:
            intra_cluster = distances[labels == label].sum() / (
                (labels == label).sum() - 1
            )
            nearest_cluster = min(
                distances[labels == other].mean()
                for other in np.unique(labels)
                if other != label
            )
            values[index] = (nearest_cluster - intra_cluster) / max(
                intra_cluster, nearest_cluster, 1e-300
            )
    return values


def build_product_features(matrix):
    """Return the standardized numeric features and one-hot categories for rows of the training matrix."""
    numeric_features = matrix[[f"z_{name}" for name in HISTORY_FEATURES]].to_numpy()
    return np.column_stack(
        [
            numeric_features,
            np.eye(matrix.category_index.max() + 1)[matrix.category_index],
        ]
    )


def time_split(series):
    """Split a daily series chronologically into 80% train and 20% test."""
    series = series.sort_values("order_day")
    return series.iloc[: len(series) * 4 // 5], series.iloc[len(series) * 4 // 5 :]


def rmse(actual, predicted):
    return np.sqrt(np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2))
