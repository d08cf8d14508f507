"""Dense NumPy reference implementations of the three classifiers."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

import numpy as np

SMOOTHING = 0.02864


def count_terms(text: str, max_words: int = 2) -> Counter:
    words = re.findall(r"\w\w+", text.lower())
    return Counter(
        " ".join(words[start : start + length])
        for length in range(1, max_words + 1)
        for start in range(len(words) - length + 1)
    )


def huber_loss(margins: np.ndarray) -> np.ndarray:
    return np.select(
        [margins >= 1, margins >= -1], [0.0, (1 - margins) ** 2], -4 * margins
    )


class DenseReferenceModels:
    def __init__(self, texts: Sequence[str], labels: Sequence, max_words=2, max_df=0.5):
        self.max_words = max_words
        doc_freqs = Counter(
            term for text in texts for term in count_terms(text, max_words)
        )
        self.terms = sorted(
            term for term, n in doc_freqs.items() if n <= max_df * len(texts)
        )
        self.labels = np.array(labels)
        self.classes = sorted(set(labels))
        self.rows = self.vectors(texts)

    def vectors(self, texts: Sequence[str]) -> np.ndarray:
        vocabulary = {term: column for column, term in enumerate(self.terms)}
        matrix = np.zeros((len(texts), len(vocabulary)))
        for row, text in enumerate(texts):
            for term, count in count_terms(text, self.max_words).items():
                if term in vocabulary:
                    matrix[row, vocabulary[term]] = count
        return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)

    def choose(self, scores: np.ndarray) -> list:
        is_top_score = scores >= scores.max(axis=1, keepdims=True) - 1e-9
        return [self.classes[index] for index in is_top_score.argmax(axis=1)]

    def multinomial(self, texts: Sequence[str], alpha: float = SMOOTHING) -> list:
        smoothed_counts = (
            np.array([self.rows[self.labels == c].sum(axis=0) for c in self.classes])
            + alpha
        )
        return self.choose(
            self.vectors(texts)
            @ np.log(smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)).T
        )

    def bernoulli(self, texts: Sequence[str], alpha: float = SMOOTHING) -> list:
        presence_by_class = [self.rows[self.labels == c] > 0 for c in self.classes]
        term_probs = np.array(
            [
                (rows.sum(axis=0) + alpha) / (len(rows) + 2 * alpha)
                for rows in presence_by_class
            ]
        )
        present = self.vectors(texts) > 0
        return self.choose(
            present @ np.log(term_probs).T + ~present @ np.log(1 - term_probs).T
        )

    def linear(self, texts: Sequence[str], alpha: float = 0.0001) -> list:
        weights, biases = zip(*(self.minimiser(c, alpha) for c in self.classes))
        return self.choose(self.vectors(texts) @ np.array(weights).T + biases)

    def objective(
        self, label, weights: np.ndarray, bias: float, alpha: float = 0.0001
    ) -> float:
        targets, sample_weights = self._one_versus_rest(label)
        losses = huber_loss(targets * (self.rows @ weights + bias))
        return (sample_weights * losses).mean() + alpha / 2 * weights @ weights

    def minimiser(self, label, alpha: float = 0.0001) -> tuple[np.ndarray, float]:
        """Fit the weights and bias by running Newton's method to convergence in the row space."""
        targets, sample_weights = self._one_versus_rest(label)
        eigenvalues, eigenvectors = np.linalg.eigh(self.rows @ self.rows.T)
        singular_values = np.sqrt(eigenvalues[eigenvalues > 1e-10])
        eigenvectors = eigenvectors[:, eigenvalues > 1e-10]
        design = np.column_stack(
            [eigenvectors * singular_values, np.ones(len(targets))]
        )
        penalty = np.append(np.full(len(singular_values), alpha), 0.0)

        def compute_objective(params: np.ndarray) -> float:
            return (
                sample_weights * huber_loss(targets * (design @ params))
            ).mean() + penalty @ params**2 / 2

        params = np.zeros(len(penalty))
        for _ in range(200):
            margins = targets * (design @ params)
            loss_derivatives = (
                -targets
                * sample_weights
                * np.clip(2 * (1 - margins), 0, 4)
                / len(targets)
            )
            gradient = design.T @ loss_derivatives + penalty * params
            if np.abs(gradient).max() < 1e-9:
                return (
                    self.rows.T @ (eigenvectors @ (params[:-1] / singular_values)),
                    params[-1],
                )
            curvatures = 2 * sample_weights * (np.abs(margins) < 1) / len(targets)
            step = np.linalg.solve(
                design.T * curvatures @ design + np.diag(penalty + 1e-9), gradient
            )
            params = min(
                (params - step / 2**halvings for halvings in range(30)),
                key=compute_objective,
            )
        raise AssertionError("Newton's method did not converge")

    def _one_versus_rest(self, label) -> tuple[np.ndarray, np.ndarray]:
        is_positive = self.labels == label
        return np.where(is_positive, 1.0, -1.0), np.where(
            is_positive, 1 / is_positive.mean() / len(self.classes), 1.0
        )


def get_training_records(features: Sequence[dict]) -> list[dict]:
    valid_records = [
        r for r in features if None not in (r["group_no"], r["cleaned_lyrics"])
    ]
    return sorted(
        (r for r in valid_records if r["is_training"] == 1), key=lambda r: r["row_id"]
    )


def fit_dense_models(records: Sequence[dict], **settings) -> DenseReferenceModels:
    texts = [r["cleaned_lyrics"] for r in records]
    labels = [r["group_no"] for r in records]
    return DenseReferenceModels(texts, labels, **settings)


def cross_validate(
    features: Sequence[dict], model_type: str, alpha: float, **settings
) -> float:
    """Return the mean accuracy over five stratified folds, fitting a separate model per fold."""
    class_counts = Counter()
    folds = [[] for _ in range(5)]
    for record in get_training_records(features):
        folds[class_counts[record["group_no"]] % 5].append(record)
        class_counts[record["group_no"]] += 1
    accuracies = []
    for fold in filter(None, folds):
        models = fit_dense_models(
            [r for other in folds if other is not fold for r in other], **settings
        )
        predicted = getattr(models, model_type)(
            [r["cleaned_lyrics"] for r in fold], alpha
        )
        accuracies.append(
            np.mean([p == r["group_no"] for p, r in zip(predicted, fold)])
        )
    return float(np.mean(accuracies))
