"""A generalised additive model with pairwise interactions, for the quality classifier.

The log-odds are a sum of lookup tables: one main effect per binned feature, plus the few pairwise interactions that
best explain the residuals of the main effects (Lou, Caruana, Gehrke and Hooker, 2013). The tables are fitted by cyclic
boosting: each is updated in turn by a shallow tree fitted on only its own features, scaled by the learning rate.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from lotline.llm.frames import pickle_module_by_value

pickle_module_by_value(__name__)


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. ``ridge`` is the L2 penalty, which shrinks the values of leaves with little support."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 6
    cycles: int = 40
    tree_depth: int = 2
    learning_rate: float = 0.05
    ridge: float = 2.0


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table with one axis per feature, and the bin edges for each axis."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's flat index into the lookup table."""
        bin_indices = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model consisting of an intercept and additive terms."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each sample."""
        contributions = (term.table.take(term.cells(samples)) for term in self.terms)
        return _logistic(sum(contributions, np.full(len(samples), self.intercept)))


def fit_additive_model(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a model to a feature matrix and 0/1 labels. With no training samples, the model always predicts 0.5."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)

    def compute_newton_step(
        term: Term, cell_indices: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the next Newton step for a term and its estimated loss reduction."""
        predicted = _logistic(log_odds)
        residual, hessian = (
            np.bincount(cell_indices, values, term.table.size).reshape(term.table.shape)
            for values in (labels - predicted, predicted * (1 - predicted))
        )
        step = _fit_tree(residual, hessian, config.tree_depth, config.ridge)
        return step, float((step * residual).sum())

    def boost_terms(terms: list[Term]) -> None:
        indexed_terms = [(term, term.cells(samples)) for term in terms]
        for term, cell_indices in indexed_terms * config.cycles:
            step = config.learning_rate * compute_newton_step(term, cell_indices)[0]
            term.table[...] += step
            log_odds[...] += step.take(cell_indices)

    features = range(samples.shape[1])
    main_effects = [
        _init_term(samples, (feature,), config.bins) for feature in features
    ]
    boost_terms(main_effects)
    candidates = [
        _init_term(samples, pair, config.pair_bins)
        for pair in combinations(features, 2)
    ]
    interactions = sorted(
        candidates, key=lambda term: -compute_newton_step(term, term.cells(samples))[1]
    )[: config.pairs]
    boost_terms(interactions)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _init_term(samples: np.ndarray, features: tuple[int, ...], n_bins: int) -> Term:
    edges = tuple(
        np.unique(np.quantile(samples[:, feature], np.arange(1, n_bins) / n_bins))
        for feature in features
    )
    return Term(
        features, edges, np.zeros([len(axis_edges) + 1 for axis_edges in edges])
    )


def _fit_tree(
    residual: np.ndarray, hessian: np.ndarray, depth: int, ridge: float
) -> np.ndarray:
    """Fit a greedy tree to residual and Hessian histograms and return the leaf value for each cell."""
    total_residual = residual.sum()
    total_hessian = hessian.sum()
    best_gain = total_residual**2 / (total_hessian + ridge)
    best_split = None
    for axis in range(residual.ndim if depth else 0):
        other_axes = tuple(other for other in range(residual.ndim) if other != axis)
        left_residual, left_hessian = (
            histogram.sum(other_axes).cumsum()[:-1] for histogram in (residual, hessian)
        )
        gains = left_residual**2 / (left_hessian + ridge) + (
            total_residual - left_residual
        ) ** 2 / (total_hessian - left_hessian + ridge)
        if len(gains) and gains.max() > best_gain:
            best_gain = gains.max()
            best_split = ([gains.argmax() + 1], axis)
    if best_split is None:
        return np.full(residual.shape, total_residual / (total_hessian + ridge))
    children = zip(np.split(residual, *best_split), np.split(hessian, *best_split))
    return np.concatenate(
        [_fit_tree(*child, depth - 1, ridge) for child in children], best_split[1]
    )
