"""In-memory reference implementations of statistics and models, written directly from their definitions."""

from html.parser import HTMLParser

import numpy as np
import pandas as pd

from tabinsight.plans.sessions.columns import DURATIONS, MEASURES


def session_features(data_dir):
    """Return unscaled features and labels for complete sessions, indexed by ascending ``session_id``."""
    sessions = (
        pd.read_parquet(f"{data_dir}/shop_sessions.parquet")
        .set_index("session_id")
        .sort_index()
    )
    skewed_cols = [*DURATIONS, "page_values"]
    sessions = sessions.dropna(subset=[*MEASURES, "weekend", "revenue"])
    sessions = sessions[(sessions[skewed_cols] > -1).all(axis=1)]
    one_hot = pd.get_dummies(sessions[["month_name", "visitor_type"]])
    features = sessions[[*MEASURES, "weekend"]].join(one_hot).astype(float)
    features[skewed_cols] = np.log1p(features[skewed_cols])
    return features, sessions.revenue.astype(int)


def standardised(features, reference):
    return (features - reference.mean()) / reference.std(ddof=0).where(
        reference.nunique() > 1, 1.0
    )


def neighbour_distances(points, count):
    """Return the distances from each point to its ``count`` nearest neighbours, excluding itself."""
    return np.array(
        [
            np.sort(np.linalg.norm(points - point, axis=1))[1 : count + 1]
            for point in points
        ]
    )


def roc_auc(labels, scores):
    labels = np.asarray(labels, bool)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def density(values, grid):
    values = np.asarray(values)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernel_means = [np.exp(-(((x - values) / bandwidth) ** 2) / 2).mean() for x in grid]
    return bandwidth, np.array(kernel_means) / (bandwidth * np.sqrt(2 * np.pi))


def softmax_model(features, labels, n_classes, penalty=1.0):
    """Return a class-probability predictor fitted by Newton's method on log loss plus ``penalty / 2 * ||w||^2``."""

    def add_intercept(x):
        return np.column_stack([np.ones(len(x)), x])

    def predict_log_proba(x, weights):
        logits = x @ weights.reshape(n_classes, -1).T
        return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)

    def loss(weights):
        return ridge @ weights**2 / 2 - (targets * predict_log_proba(x, weights)).sum()

    x = add_intercept(features)
    targets = np.eye(n_classes)[np.asarray(labels)]
    ridge = np.tile([0.0] + [penalty] * (x.shape[1] - 1), n_classes)
    weights = np.zeros(len(ridge))
    for _ in range(40):
        p = np.exp(predict_log_proba(x, weights))
        blocks = [
            [x.T * (p[:, a] * ((a == b) - p[:, b])) @ x for b in range(n_classes)]
            for a in range(n_classes)
        ]
        gradient = ((p - targets).T @ x).ravel() + ridge * weights
        step = np.linalg.lstsq(
            np.block(blocks) + np.diag(ridge), gradient, rcond=1e-13
        )[0]
        while loss(weights - step) > loss(weights) + 1e-7:
            step /= 2
        weights = weights - step
    return lambda x_new: np.exp(predict_log_proba(add_intercept(x_new), weights))


def logistic_model(features, labels, penalty=1.0):
    """Return a predictor of P(label = 1). Two-class softmax splits each weight in half, so the penalty is doubled."""
    model = softmax_model(features, labels, 2, 2 * penalty)
    return lambda x_new: model(x_new)[:, 1]


def hinge_objective(features, labels, weights):
    margins = weights[0] + features @ weights[1:]
    return (
        weights[1:] @ weights[1:] / 2
        + np.maximum(0, 1 - (2 * labels - 1) * margins).sum()
    )


def min_hinge_objective(features, labels):
    """Return the minimum of the hinge loss objective, using iteratively reweighted least squares."""
    signed = (
        np.column_stack([np.ones(len(features)), features]) * (2 * labels - 1)[:, None]
    )
    ridge = np.diag([0.0] + [1.0] * features.shape[1])
    weights = np.zeros(signed.shape[1])
    for _ in range(400):
        slack = np.maximum(np.abs(1 - signed @ weights), 1e-6)
        weights = np.linalg.solve(
            signed.T / (2 * slack) @ signed + ridge,
            signed.T @ ((1 + slack) / (2 * slack)),
        )
    return hinge_objective(features, labels, weights)


def lowess(x, y):
    x, y, weights = np.asarray(x), np.asarray(y), np.ones(len(x))
    for _ in range(4):
        fitted = np.empty(len(x))
        for x0 in np.unique(x):
            distances = np.abs(x - x0)
            radius = np.sort(distances)[2 * len(x) // 3 - 1]
            sqrt_w = np.sqrt(
                weights * (1 - np.minimum(distances / radius, 1) ** 3) ** 3
            )
            fitted[x == x0] = np.linalg.lstsq(
                np.column_stack([sqrt_w, sqrt_w * (x - x0)]), sqrt_w * y, rcond=None
            )[0][0]
        residuals = np.abs(y - fitted)
        weights = (1 - np.minimum(residuals / (6 * np.median(residuals)), 1) ** 2) ** 2
    return fitted


class Document(HTMLParser):
    """Standard-library HTML parser that records elements in document order, with their ancestors and text."""

    def __init__(self, html):
        super().__init__()
        self.elements, self._open = [], []
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        element = {
            "tag": tag,
            "attrs": dict(attrs),
            "text": "",
            "at": len(self.elements),
        }
        self.elements.append(
            element | {"ancestors": [parent["at"] for parent in self._open]}
        )
        if tag not in ("br", "hr", "img", "input", "link", "meta", "source"):
            self._open.append(self.elements[-1])

    def handle_endtag(self, tag):
        if any(element["tag"] == tag for element in self._open):
            while self._open.pop()["tag"] != tag:
                pass

    def handle_data(self, data):
        if not (self._open and self._open[-1]["tag"] == "script"):
            for element in self._open:
                element["text"] += data

    def find(self, rule):
        ancestor, preceding = (
            related and self.find(related) for related in (rule.inside, rule.after)
        )
        for element in self.elements:
            classes = (element["attrs"].get("class") or "").split()
            attributes = element["attrs"] | {"class": " ".join(classes)}
            if (
                element["tag"] == rule.tag
                and all(
                    attributes.get(name) == value
                    for name, value in rule.attributes.items()
                )
                and (not rule.has_class or rule.has_class in classes)
                and (
                    not rule.inside
                    or (ancestor and ancestor["at"] in element["ancestors"])
                )
                and (not rule.after or (preceding and preceding["at"] < element["at"]))
            ):
                return element
        return None

    def text(self, rule):
        return (self.find(rule) or {}).get("text")
