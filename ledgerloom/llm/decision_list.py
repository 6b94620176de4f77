"""Decision lists learned by sequential covering with reduced-error pruning.

The algorithm follows Fuernkranz and Widmer (1994), with the pruning metric of Cohen (1995).
"""

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

Statistics = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A predicate of the form `statistic > threshold` or `statistic <= threshold`."""

    statistic: str
    is_over: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_over else '<='} {self.threshold}"

    def test(self, values: np.ndarray | Column) -> np.ndarray | Column:
        return values > self.threshold if self.is_over else values <= self.threshold


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))

    def covers(self, features: Statistics) -> np.ndarray:
        return reduce(
            operator.and_, (c.test(features[c.statistic]) for c in self.conditions)
        )

    def to_column(self) -> Column:
        return reduce(
            operator.and_, (c.test(col(c.statistic)) for c in self.conditions)
        )


def first_match(rules: list[Rule]) -> Column:
    """Build a CASE expression that returns the text of the first matching rule, or null."""
    if not rules:
        return lit(None).cast("string")
    case_expr = when(rules[0].to_column(), str(rules[0]))
    for rule in rules[1:]:
        case_expr = case_expr.when(rule.to_column(), str(rule))
    return case_expr


def learn_rules(
    features: Statistics,
    is_target: np.ndarray,
    min_precision: float = 0.8,
    min_coverage: int = 3,
) -> list[Rule]:
    """Learn an ordered list of rules that identify the target rows.

    Each rule is grown on two thirds of the uncovered rows and pruned on the other third. Learning
    stops after three consecutive splits yield no rule that passes validation.
    """
    rng = np.random.default_rng(0)
    rules = []
    failures = 0
    while failures < 3 and is_target.sum() >= min_coverage:
        in_prune_set = np.zeros(len(is_target), bool)
        in_prune_set[np.lexsort((rng.random(len(is_target)), ~is_target))[2::3]] = True
        conditions = _grow_rule(
            _select_rows(features, ~in_prune_set), is_target[~in_prune_set]
        )
        failures += 1
        if not conditions:
            continue
        rule = _prune_rule(
            conditions, _select_rows(features, in_prune_set), is_target[in_prune_set]
        )
        covered = rule.covers(features)
        prune_labels = is_target[covered & in_prune_set]
        covered_labels = is_target[covered]
        generalizes = 2 * prune_labels.sum() > len(prune_labels)
        if (
            generalizes
            and len(covered_labels) >= min_coverage
            and covered_labels.mean() >= min_precision
        ):
            rules.append(rule)
            features = _select_rows(features, ~covered)
            is_target = is_target[~covered]
            failures = 0
    return rules


def _select_rows(features: Statistics, mask: np.ndarray) -> Statistics:
    return {name: values[mask] for name, values in features.items()}


def _grow_rule(features: Statistics, is_target: np.ndarray) -> list[Condition]:
    """Add the highest-gain condition until only targets are covered or no gain is positive."""
    conditions = []
    while is_target.any() and not is_target.all():
        splits = [
            _find_best_split(name, is_over, values, is_target)
            for name, values in features.items()
            for is_over in (True, False)
            if values.min() < values.max()
        ]
        gain, _, best = max(splits, key=lambda split: split[:2], default=(0, 0, None))
        if gain <= 0:
            break
        conditions.append(best)
        covered = best.test(features[best.statistic])
        features, is_target = _select_rows(features, covered), is_target[covered]
    return conditions


def _find_best_split(
    statistic: str, is_over: bool, values: np.ndarray, is_target: np.ndarray
) -> tuple[float, float, Condition]:
    """Return the FOIL information gain, normalized margin and condition of the best split."""
    sort_order = np.argsort(-values if is_over else values)
    sorted_values = values[sort_order]
    n_targets = np.cumsum(is_target[sort_order])
    split_indices = np.flatnonzero(sorted_values[1:] != sorted_values[:-1])
    precision = np.maximum(n_targets[split_indices], 1) / (split_indices + 1)
    gains = n_targets[split_indices] * np.log2(precision / is_target.mean())
    low, high = sorted(sorted_values[split_indices[gains.argmax()] :][:2].tolist())
    condition = Condition(statistic, is_over, _choose_round_threshold(low, high))
    return gains.max(), (high - low) / values.std(), condition


def _choose_round_threshold(low: float, high: float) -> float:
    """Return the value with the fewest digits in the interval's middle half, for readable rules."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(value for value in rounded if abs(value - midpoint) <= (high - low) / 4)


def _prune_rule(
    conditions: list[Condition], features: Statistics, is_target: np.ndarray
) -> Rule:
    """Return the shortest prefix of `conditions` with the best score on the pruning set."""

    def score_rule(rule: Rule) -> float:
        covered_labels = is_target[rule.covers(features)]
        return (2 * covered_labels.sum() - len(covered_labels)) / (
            len(covered_labels) + 1
        )

    return max(
        (Rule(tuple(conditions[: n + 1])) for n in range(len(conditions))),
        key=score_rule,
    )
