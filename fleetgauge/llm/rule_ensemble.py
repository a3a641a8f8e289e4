"""Sparse rule ensembles (Friedman and Popescu, 2008) that Spark evaluates as a single column expression.

Shallow boosted trees are used only to generate candidate rules: the path to each node is a conjunction of threshold
conditions. An L1-regularized (lasso) logistic regression then fits all rules jointly and sets most weights to zero.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import add, and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_SPLIT_CANDIDATES = 64
_LEARNING_RATE = 0.3
# Fraction of features sampled per split, so that the candidate rules cover all features.
_FEATURE_SUBSAMPLE_RATIO = 0.5
_MIN_SAMPLES_LEAF = 3
# Regularization path, as fractions of the smallest penalty that sets every rule weight to zero.
_PENALTY_PATH = np.geomspace(0.5, 0.001, 12)
_CV_FOLDS = 4
_MAX_STEPS = 50
_TOLERANCE = 1e-6


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the threshold condition on a struct column or a dict of arrays keyed by feature name."""
        return (
            features[self.feature] > self.threshold
            if self.above
            else features[self.feature] <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def evaluate_rule(rule: Rule, features):
    return reduce(and_, [condition.holds(features) for condition in rule])


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds of label 1 are the ``intercept`` plus the weights of the matching rules.

    Rules are sorted by descending absolute weight.
    """

    intercept: float
    rules: Sequence[Rule] = ()
    weights: Sequence[float] = ()

    def log_odds(self, features: dict[str, np.ndarray]) -> np.ndarray | float:
        return self.intercept + sum(
            weight * evaluate_rule(rule, features)
            for rule, weight in zip(self.rules, self.weights)
        )

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 for a struct of features, using only expressions that support codegen."""
        terms = [
            F.when(evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in zip(self.rules, self.weights)
        ]
        while len(terms) > 1:
            # Sum pairwise to keep the expression tree shallow for any number of rules.
            terms = [reduce(add, terms[i : i + 2]) for i in range(0, len(terms), 2)]
        return 1 / (1 + F.exp(-reduce(add, terms, F.lit(self.intercept))))

    def objections(self, features: Column) -> Column:
        """Return the reasons against label 1 as an array of strings, by descending absolute weight.

        The reasons are each matching rule with a negative weight, and the negation of each condition that prevents a
        rule with a positive weight from matching.
        """
        negative_rules = []
        for rule, weight in zip(self.rules, self.weights):
            negative_rules += (
                [rule]
                if weight < 0
                else [
                    (condition._replace(above=not condition.above),)
                    for condition in rule
                ]
            )
        reasons = [
            F.when(evaluate_rule(rule, features), " and ".join(map(str, rule)))
            for rule in dict.fromkeys(negative_rules)
        ]
        return F.array_compact(F.array(*reasons).cast("array<string>"))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "RuleEnsemble":
        fields = json.loads(text)
        rules = tuple(
            tuple(Condition(*condition) for condition in rule)
            for rule in fields["rules"]
        )
        return cls(fields["intercept"], rules, tuple(fields["weights"]))


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels. If either class is missing, the model is just the smoothed prior log-odds.

    Cross-validation selects the strongest penalty whose loss is within one standard error of the best. Each fold
    grows its own trees, since rules fitted on the validation examples would leak their labels and bias the loss.
    """

    def select_rows(mask: np.ndarray) -> dict[str, np.ndarray]:
        return {name: values[mask] for name, values in features.items()}

    models = _fit_ensemble_path(features, labels, n_trees, depth, seed)
    if not models[-1].rules:
        return models[-1]
    losses = np.empty((len(models), len(labels)))
    # Stratify the folds: round-robin assignment in label order spreads the minority class evenly.
    folds = np.argsort(np.argsort(labels, kind="stable")) % _CV_FOLDS
    for held_out in (folds == fold for fold in range(_CV_FOLDS)):
        for i, model in enumerate(
            _fit_ensemble_path(
                select_rows(~held_out), labels[~held_out], n_trees, depth, seed
            )
        ):
            log_odds = model.log_odds(select_rows(held_out))
            losses[i, held_out] = (
                np.logaddexp(0, log_odds) - labels[held_out] * log_odds
            )
    excess_losses = losses - losses[losses.mean(axis=1).argmin()]
    return models[
        np.argmax(
            excess_losses.mean(axis=1)
            <= excess_losses.std(axis=1) / np.sqrt(len(labels))
        )
    ]


def _fit_ensemble_path(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    seed: int,
) -> list[RuleEnsemble]:
    """Fit one model for each penalty on the regularization path."""
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    candidate_rules = []
    if 0 < labels.sum() < len(labels):
        candidate_rules = _generate_boosted_rules(
            features, labels, prior, n_trees, depth, np.random.default_rng(seed)
        )
    # Deduplicate rules that match identical or complementary sets of examples, keeping the shortest.
    unique_rules: dict[bytes, Rule] = {}
    for rule in sorted(
        candidate_rules,
        key=lambda rule: (len(rule), evaluate_rule(rule, features).sum()),
    ):
        matches = evaluate_rule(rule, features)
        unique_rules.setdefault(np.packbits(matches ^ matches[0]).tobytes(), rule)
    if not unique_rules:
        return [RuleEnsemble(prior)] * len(_PENALTY_PATH)

    def build_ensemble(intercept: float, *weights: float) -> RuleEnsemble:
        active_rules = [
            (rule, weight)
            for rule, weight in zip(unique_rules.values(), weights)
            if weight
        ]
        return RuleEnsemble(
            intercept, *zip(*sorted(active_rules, key=lambda pair: -abs(pair[1])))
        )

    design = np.column_stack(
        [
            np.ones(len(labels), bool),
            *(evaluate_rule(rule, features) for rule in unique_rules.values()),
        ]
    )
    penalties = (
        np.abs((labels - labels.mean()) @ design).max() / len(labels) * _PENALTY_PATH
    )
    return [
        build_ensemble(*weights)
        for weights in lasso_path(design, labels, penalties).tolist()
    ]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _generate_boosted_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    n_trees: int,
    depth: int,
    rng,
) -> list[Rule]:
    """Fit gradient-boosted trees and return the path to every non-root node as a rule."""
    thresholds = {
        name: _candidate_thresholds(values) for name, values in features.items()
    }
    bins = {
        name: np.searchsorted(thresholds[name], values)
        for name, values in features.items()
    }
    log_odds = np.full(len(labels), prior)

    def grow_tree(
        rows: np.ndarray, path: Rule, residuals: np.ndarray, hessians: np.ndarray
    ) -> Iterator[Rule]:
        sampled_features = [
            name
            for name in features
            if len(path) < depth and rng.random() < _FEATURE_SUBSAMPLE_RATIO
        ]
        splits = [
            (*_find_best_split(bins[name][rows], residuals[rows], hessians[rows]), name)
            for name in sampled_features
        ]
        gain, split_bin, name = max(splits, default=(0, 0, ""))
        if gain <= _TOLERANCE:
            log_odds[rows] += (
                _LEARNING_RATE * residuals[rows].sum() / (hessians[rows].sum() + 1)
            )
            return
        for above in (False, True):
            child_path = (
                *path,
                Condition(name, above, float(thresholds[name][split_bin])),
            )
            # Keep only the last condition per feature and direction, since it is the tightest bound.
            yield tuple(
                sorted({condition[:2]: condition for condition in child_path}.values())
            )
            yield from grow_tree(
                rows[(bins[name][rows] > split_bin) == above],
                child_path,
                residuals,
                hessians,
            )

    rules = []
    for _ in range(n_trees):
        probs = _sigmoid(log_odds)
        rules += grow_tree(
            np.arange(len(labels)), (), labels - probs, probs * (1 - probs)
        )
    return rules


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, at evenly spaced quantiles and in the widest gaps."""
    distinct = np.unique(values)
    quantile_idx = np.searchsorted(
        distinct,
        np.quantile(values, np.linspace(0, 1, _MAX_SPLIT_CANDIDATES), method="lower"),
    )
    lower_idx = np.union1d(
        quantile_idx[quantile_idx < len(distinct) - 1],
        np.argsort(np.diff(distinct))[-_MAX_SPLIT_CANDIDATES:],
    )
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, int]:
    """Return the best split's gain and the last bin of its left child. Ties resolve to the middle candidate."""
    left_sizes, cum_residual, cum_hessian = (
        np.bincount(bins, weights).cumsum() for weights in (None, residuals, hessians)
    )
    left_score = cum_residual**2 / (cum_hessian + 1)
    right_score = (cum_residual[-1] - cum_residual) ** 2 / (
        cum_hessian[-1] - cum_hessian + 1
    )
    gains = np.where(
        np.minimum(left_sizes, len(bins) - left_sizes) >= _MIN_SAMPLES_LEAF,
        left_score + right_score - left_score[-1],
        0,
    )
    best_bins = np.flatnonzero(gains == gains.max())
    return float(gains.max()), int(best_bins[len(best_bins) // 2])


def lasso_path(
    design: np.ndarray, labels: np.ndarray, penalties: Sequence[float]
) -> np.ndarray:
    """Return the weights that minimize the L1-penalized mean logistic loss for each of the decreasing penalties.

    ``design`` is a boolean matrix whose first column is the unpenalized intercept. The solver computes Newton steps
    by coordinate descent (Friedman, Hastie and Tibshirani, 2010), on the distinct rows and the active set of columns.
    """
    _, unique_idx, inverse = np.unique(
        np.packbits(design, axis=1), axis=0, return_index=True, return_inverse=True
    )
    rows = design[unique_idx].astype(float)
    inverse = inverse.ravel()
    row_freq = np.bincount(inverse) / len(labels)
    positive_freq = np.bincount(inverse, labels) / len(labels)
    weights, path = np.zeros(design.shape[1]), []

    def objective(candidate: np.ndarray, l1_penalties: np.ndarray) -> float:
        log_odds = rows @ candidate
        return (
            row_freq @ np.logaddexp(0, log_odds)
            - positive_freq @ log_odds
            + l1_penalties @ np.abs(candidate)
        )

    for penalty in penalties:
        l1_penalties = np.r_[0, np.full(len(weights) - 1, penalty)]
        for _ in range(_MAX_STEPS):
            probs = _sigmoid(rows @ weights)
            prev_loss = objective(weights, l1_penalties)
            neg_gradient = (positive_freq - row_freq * probs) @ rows
            active = (weights != 0) | (np.abs(neg_gradient) > l1_penalties)
            step = np.zeros_like(weights)
            hessian = (rows[:, active].T * (row_freq * probs * (1 - probs))) @ rows[
                :, active
            ]
            step[active] = (
                _coordinate_descent(
                    hessian, neg_gradient[active], weights[active], l1_penalties[active]
                )
                - weights[active]
            )
            while (new_loss := objective(weights + step, l1_penalties)) > prev_loss:
                step /= 2
            weights = weights + step
            if prev_loss - new_loss <= _TOLERANCE * prev_loss:
                break
        path.append(weights)
    return np.array(path)


def _coordinate_descent(
    hessian: np.ndarray,
    neg_gradient: np.ndarray,
    weights: np.ndarray,
    l1_penalties: np.ndarray,
) -> np.ndarray:
    """Minimize an L1-penalized quadratic by soft-thresholding one weight at a time."""
    diagonal = (hessian.diagonal() + _TOLERANCE**2).tolist()
    for _ in range(_MAX_STEPS):
        max_update = 0.0
        for i, penalty in enumerate(l1_penalties.tolist()):
            rho = neg_gradient[i] + diagonal[i] * weights[i]
            if (
                delta := (max(rho - penalty, 0) + min(rho + penalty, 0)) / diagonal[i]
                - weights[i]
            ):
                weights[i] += delta
                neg_gradient -= delta * hessian[i]
                max_update = max(max_update, abs(delta) * diagonal[i])
        if max_update < _TOLERANCE:
            break
    return weights
