"""Sparse rule ensembles, based on Friedman and Popescu, "Predictive learning via rule ensembles" (2008).

Every path in a set of shallow boosted trees is a candidate rule. Lasso logistic regression selects a small
subset, which compiles into a single column expression, so that scoring needs no Python UDF.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

NUM_TREES = 40
MAX_DEPTH = 3
MIN_LEAF_ROWS = 2
LEARNING_RATE = 0.1
# Fraction of rows and features sampled for each tree, to diversify the rules.
SUBSAMPLE_RATE = 0.6
L1_PENALTY = 0.0005
MAX_NEWTON_STEPS = 200
RULES_ADMITTED_PER_STEP = 4
SWEEPS_PER_STEP = 20
TOLERANCE = 1e-7

FeatureArrays = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """A split condition: ``statistic > threshold`` if ``above``, otherwise ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def holds[T: (np.ndarray, Column)](rule: Rule, features: Mapping[str, T] | Column) -> T:
    """Return whether all of a rule's conditions are met. Takes arrays for training or a struct column for scoring."""
    predicates = (
        features[name] > threshold if above else features[name] <= threshold
        for name, above, threshold in rule
    )
    return reduce(and_, predicates)


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log odds are an intercept plus the weights of the matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    @property
    def statistics(self) -> list[str]:
        """The sorted names of the features used by any rule."""
        return sorted(
            {condition.statistic for rule in self.weights for condition in rule}
        )

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1, given a struct with a field for each name in `statistics`."""
        terms = [
            when(holds(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        sorted_rules = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in sorted_rules
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rule_ensemble(
    features: FeatureArrays,
    labels: np.ndarray,
    penalty: float = L1_PENALTY,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to one array per feature and 0/1 labels. A higher ``penalty`` selects fewer rules.

    Unless both classes are present, the model has no rules and predicts the smoothed positive rate (0.5 if empty).
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    rules = (
        _generate_candidate_rules(features, labels, np.random.default_rng(seed))
        if len(set(labels)) > 1
        else []
    )
    if not rules:
        return RuleEnsemble(prior, {})
    design_matrix = np.array(
        [np.ones(len(labels), bool), *(holds(rule, features) for rule in rules)],
        np.float32,
    )
    intercept, *weights = fit_lasso_logistic(design_matrix, labels, penalty).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def _generate_candidate_rules(
    features: FeatureArrays, labels: np.ndarray, rng: np.random.Generator
) -> list[Rule]:
    """Return the paths to all boosted tree nodes, keeping only the shortest of those that match the same rows."""
    residuals = labels - labels.mean()
    paths: list[Rule] = []
    for _ in range(NUM_TREES):
        rows = np.flatnonzero(rng.random(len(labels)) < SUBSAMPLE_RATE)
        feature_names = rng.permutation(list(features))[
            : int(np.ceil(SUBSAMPLE_RATE * len(features)))
        ].tolist()
        for path, leaf_mean in list(
            _grow_tree(features, feature_names, residuals, rows, ())
        ):
            paths.append(path)
            residuals = residuals - LEARNING_RATE * leaf_mean * holds(path, features)
    rules_by_mask = {
        np.packbits(holds(path, features)).tobytes(): path
        for path in sorted(paths, key=len, reverse=True)
    }
    return list(rules_by_mask.values())


def _grow_tree(
    features: FeatureArrays,
    feature_names: Sequence[str],
    residuals: np.ndarray,
    rows: np.ndarray,
    path: Rule,
) -> Iterator[tuple[Rule, float]]:
    """Yield (path, value) for each non-root node of a regression tree: the mean residual for a leaf, otherwise 0."""
    gain = 0.0
    if len(path) < MAX_DEPTH and len(rows) >= 2 * MIN_LEAF_ROWS:
        gain, threshold, name = max(
            (*_find_best_split(features[name][rows], residuals[rows]), name)
            for name in feature_names
        )
    is_split = gain > TOLERANCE
    if path:
        yield path, 0.0 if is_split else residuals[rows].mean()
    for above in (False, True) if is_split else ():
        child_rows = rows[(features[name][rows] > threshold) == above]
        other_conditions = tuple(
            condition for condition in path if condition[:2] != (name, above)
        )
        if len(other_conditions) < len(path):
            # Tightening an existing bound does not lengthen the path, so emit a leaf to limit the recursion depth.
            yield (*other_conditions, Condition(name, above, threshold)), residuals[
                child_rows
            ].mean()
        else:
            yield from _grow_tree(
                features,
                feature_names,
                residuals,
                child_rows,
                (*path, Condition(name, above, threshold)),
            )


def _find_best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the largest reduction in squared error and its threshold, the midpoint of two adjacent values."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    left_sums = np.cumsum(residuals[order] - residuals.mean())[:-1]
    left_counts = np.arange(1, len(values))
    right_counts = len(values) - left_counts
    is_valid = (values[:-1] < values[1:]) & (
        np.minimum(left_counts, right_counts) >= MIN_LEAF_ROWS
    )
    gains = is_valid * left_sums**2 * (1 / left_counts + 1 / right_counts)
    best = gains.argmax()
    return float(gains[best]), float(values[best : best + 2].mean())


def fit_lasso_logistic(
    design_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise mean log loss plus ``penalty`` times the L1 norm of the weights, using proximal Newton steps.

    ``design_matrix`` has one row per term. The first is the intercept and is not penalised. Each step updates an
    active set: the terms with non-zero weights and the few whose gradient most exceeds the penalty.
    """
    weights = np.zeros(len(design_matrix))
    penalties = np.append(0.0, np.full(len(design_matrix) - 1, penalty))
    margins, loss = np.zeros(len(labels)), np.log(2)
    for _ in range(MAX_NEWTON_STEPS):
        probabilities = (1 + np.tanh(margins / 2)) / 2
        gradient = (
            design_matrix
            @ (probabilities - labels).astype(design_matrix.dtype)
            / len(labels)
        )
        kkt_violations = np.where(weights == 0, np.abs(gradient) - penalties, -np.inf)
        active = np.union1d(
            np.append(0, np.flatnonzero(weights)),
            np.argsort(-kkt_violations)[:RULES_ADMITTED_PER_STEP],
        )
        terms = design_matrix[active].astype(np.float64)
        hessian = (
            (terms * np.maximum(probabilities * (1 - probabilities), 1e-5))
            @ terms.T
            / len(labels)
        )
        direction = _coordinate_descent(
            hessian, gradient[active], weights[active], penalties[active]
        )

        for step_size in 0.5 ** np.arange(20):
            trial_weights = weights[active] + step_size * direction
            margins = trial_weights @ terms
            trial_loss = np.mean(
                np.logaddexp(0, margins) - labels * margins
            ) + penalties[active] @ np.abs(trial_weights)
            if trial_loss < loss:
                weights[active] = trial_weights
                break
        if loss - trial_loss < TOLERANCE:
            break
        loss = trial_loss
    return weights


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Return the update that minimises the penalised quadratic model, soft thresholding one weight at a time."""
    direction = np.zeros(len(weights))
    for j in np.tile(np.flatnonzero(hessian.diagonal()), SWEEPS_PER_STEP):
        curvature = hessian[j, j]
        rho = (
            curvature * (weights[j] + direction[j])
            - gradient[j]
            - hessian[j] @ direction
        )
        direction[j] = (
            np.sign(rho) * max(abs(rho) - penalties[j], 0) / curvature - weights[j]
        )
    return direction
