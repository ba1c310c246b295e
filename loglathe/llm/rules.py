"""Sparse rule ensembles: tree paths as conjunctive rules, weighted by a lasso logistic regression.

Models are fitted in memory on a bounded sample. The result is a small set of interpretable rules
that compile into a single Spark column expression.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

BINS = 64
LEARNING_RATE = 0.3
MIN_LEAF_ROWS = 3


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def holds(
    rule: Rule, features: Column | Mapping[str, np.ndarray]
) -> Column | np.ndarray:
    """Return whether all conditions of a rule are met, given a struct column or a mapping of feature arrays."""
    return reduce(
        and_, ((features[name] > threshold) == above for name, above, threshold in rule)
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """Binary classifier whose log-odds for label 1 are the intercept plus the weights of the matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self, features: Column) -> Column:
        terms = (
            when(holds(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def to_json(self) -> str:
        return json.dumps(
            {"intercept": self.intercept, "rules": list(self.weights.items())}
        )

    @classmethod
    def from_json(cls, json_str: str) -> RuleEnsemble:
        data = json.loads(json_str)
        return cls(
            data["intercept"],
            {
                tuple(map(Condition._make, rule)): weight
                for rule, weight in data["rules"]
            },
        )

    def __str__(self) -> str:
        rules = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.2f}", *rules])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _generate_tree_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int,
    max_depth: int,
) -> Iterator[Rule]:
    """Fit gradient-boosted trees and yield the path to every non-root node as a rule.

    Each tree is trained on a random half of the rows and half of the features.
    """
    rng = np.random.default_rng(0)
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    bins = {
        name: np.searchsorted(np.quantile(values, quantiles), values)
        for name, values in features.items()
    }
    predictions = np.full(len(labels), labels.mean())

    def find_best_split(
        rows: np.ndarray, name: str, residuals: np.ndarray
    ) -> tuple[float, str, float]:
        counts = np.cumsum(np.bincount(bins[name][rows], minlength=BINS))
        sums = np.cumsum(
            np.bincount(bins[name][rows], residuals - residuals.mean(), BINS)
        )
        is_valid_split = np.minimum(counts, len(rows) - counts) >= MIN_LEAF_ROWS
        gains = is_valid_split * sums**2 / np.maximum(counts * (len(rows) - counts), 1)
        if gains.max() < 1e-12:
            return 0.0, name, 0.0
        values = features[name][rows]
        left_mask = bins[name][rows] <= gains.argmax()
        return (
            gains.max(),
            name,
            float(values[left_mask].max() + values[~left_mask].min()) / 2,
        )

    def grow_tree(
        path: Rule, rows: np.ndarray, feature_names: Sequence[str]
    ) -> Iterator[Rule]:
        residuals = labels[rows] - predictions[rows]
        splits = [
            find_best_split(rows, name, residuals)
            for name in feature_names
            if len(path) < max_depth
        ]
        gain, name, threshold = max(splits, default=(0, "", 0))
        if gain == 0:
            predictions[holds(path, features) if path else ...] += (
                LEARNING_RATE * residuals.mean()
            )
            return
        for above in (False, True):
            child = (*path, Condition(name, above, threshold))
            yield child
            yield from grow_tree(
                child, rows[(features[name][rows] > threshold) == above], feature_names
            )

    for _ in range(num_trees):
        rows = rng.permutation(len(labels))[len(labels) // 2 :]
        yield from grow_tree(
            (), rows, rng.permutation(list(features))[len(features) // 2 :].tolist()
        )


def _fit_lasso_logistic(
    rule_matches: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit the intercept and rule weights by coordinate descent on successive quadratic approximations.

    Rows with the same label and the same matching rules are deduplicated into one weighted sample.
    """
    packed = np.packbits(np.column_stack([rule_matches, labels == 1]), axis=1)
    patterns = np.ascontiguousarray(packed).view(f"V{packed.shape[1]}").ravel()
    _, rows, counts = np.unique(patterns, return_index=True, return_counts=True)
    design = np.column_stack([np.ones(len(rows)), rule_matches[rows]])
    labels = labels[rows]
    sample_weights = counts / counts.sum()
    penalties = np.r_[0, np.full(rule_matches.shape[1], penalty)]
    weights = np.zeros(design.shape[1])
    for _ in range(25):
        prev_weights = weights.copy()
        probs = _sigmoid(design @ weights)
        gradient = design.T @ (sample_weights * (probs - labels))
        hessian = (
            design.T * (sample_weights * np.maximum(probs * (1 - probs), 1e-3))
        ) @ design
        for _ in range(20):
            for j in np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties)):
                rho = hessian[j, j] * weights[j] - gradient[j]
                step = (
                    np.sign(rho) * max(abs(rho) - penalties[j], 0) / hessian[j, j]
                    - weights[j]
                )
                weights[j] += step
                gradient += step * hessian[j]
        if np.abs(weights - prev_weights).max() < 1e-2:
            break
    return weights


def fit_rule_ensemble(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int = 30,
    max_depth: int = 3,
    penalty: float = 5e-4,
) -> RuleEnsemble:
    """Fit a rule ensemble to binary (0/1) labels. A higher L1 ``penalty`` selects fewer rules.

    If either class is missing, return an intercept-only model that predicts the smoothed positive rate.
    """
    num_positives = int(labels.sum())
    prior = RuleEnsemble(
        float(np.log((num_positives + 1) / (len(labels) - num_positives + 1))), {}
    )
    if num_positives in (0, len(labels)):
        return prior
    # Deduplicate rules that match the same rows, keeping the shortest.
    paths = sorted(
        _generate_tree_rules(features, labels, num_trees, max_depth),
        key=len,
        reverse=True,
    )
    rules = sorted(
        {np.packbits(holds(rule, features)).tobytes(): rule for rule in paths}.values(),
        key=len,
    )
    if not rules:
        return prior
    rule_matches = np.column_stack([holds(rule, features) for rule in rules])
    intercept, *weights = _fit_lasso_logistic(rule_matches, labels, penalty).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )
