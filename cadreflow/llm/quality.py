"""Quality scoring with a sparse ensemble of interpretable rules over text statistics.

Follows RuleFit from Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008). Shallow
boosted trees generate one candidate rule for the path to each node. Logistic regression with a
lasso penalty selects a few of them, which are compiled into a single Spark expression, so scoring
runs in the JVM without a Python UDF.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadreflow.llm.text_statistics import STATISTICS, bind_once, text_statistics
from cadreflow.llm.training import fit_logistic, sample_labelled_texts, sigmoid

_LEARNING_RATE = 0.3
_MIN_LEAF_SIZE = 3

# Maps each statistic's name to its values across all examples.
FeatureColumns = dict[str, np.ndarray]


class Condition(NamedTuple):
    """A threshold predicate on one statistic: ``>`` if `above` is set, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features: FeatureColumns | Column) -> np.ndarray | Column:
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...] = ()

    def holds(self, features: FeatureColumns | Column) -> np.ndarray | Column:
        return reduce(operator.and_, (cond.holds(features) for cond in self.conditions))

    def narrowed(self, condition: Condition) -> Rule:
        """Return a child rule with `condition` added, replacing a looser bound on the same side."""
        bound_key = (condition.statistic, condition.above)
        others = (
            cond
            for cond in self.conditions
            if (cond.statistic, cond.above) != bound_key
        )
        return Rule(tuple(sorted([*others, condition])))

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class QualityModel:
    """Models the log-odds of good quality as the intercept plus the weights of matching rules."""

    weights: dict[Rule, float]
    intercept: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the text is of good quality, without truncating it.

        Null is scored as an empty string, whose statistics are all 0. The score depends only on
        the text, so duplicate rows get the same score and no other column is read or modified.
        """

        def compute_margin(features: Column) -> Column:
            terms = (
                F.when(r.holds(features), w).otherwise(0.0)
                for r, w in self.weights.items()
            )
            return F.aggregate(
                F.array(*terms), F.lit(self.intercept), lambda acc, x: acc + x
            )

        feature_names = sorted(
            {cond.statistic for rule in self.weights for cond in rule.conditions}
        )
        log_odds = (
            bind_once(text_statistics(text, feature_names), compute_margin)
            if feature_names
            else F.lit(self.intercept)
        )
        return 1 / (1 + F.exp(-log_odds))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda pair: -abs(pair[1]))
        return "\n".join(
            f"{w:+.2f} {rule}" for rule, w in [("always", self.intercept), *ranked]
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    id_column: str = "doc_id",
    text: str = "text",
    max_examples: int = 20_000,
    trees: int = 40,
    depth: int = 3,
    lasso: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Train a quality model on up to `max_examples` of the `docs` labelled 1 (good) or 0 (bad).

    Statistics are collected to the driver, but texts are not. Null ids and labels are ignored,
    texts are deduplicated, and conflicting labels resolve to 1. If there are no negative examples,
    every text scores 1.
    """
    examples = sample_labelled_texts(docs, labels, label, max_examples, id_column, text)
    stats_table = examples.select(
        "label", F.inline(F.array(text_statistics("text")))
    ).toArrow()
    # The trees subsample rows by position, so row order must not depend on partitioning.
    stats_table = stats_table.sort_by(
        [(name, "ascending") for name in stats_table.column_names]
    )
    targets = stats_table["label"].to_numpy()
    if targets.all():
        return QualityModel({}, np.inf)
    features = {name: stats_table[name].to_numpy() for name in STATISTICS}
    rules = sorted(
        set(
            _generate_boosted_rules(
                features, targets, trees, depth, np.random.default_rng(seed)
            )
        )
    )
    return _select_rules(rules, features, targets, lasso)


def _generate_boosted_rules(
    features: FeatureColumns,
    targets: np.ndarray,
    trees: int,
    depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Yield the decision paths of gradient-boosted trees grown with row and feature subsampling."""
    margins = np.zeros(len(targets))
    for _ in range(trees):
        probabilities = sigmoid(margins)
        residuals = targets - probabilities
        hessians = probabilities * (1 - probabilities)
        names = rng.choice(list(features), len(features) // 2, replace=False).tolist()
        feature_subset = {name: features[name] for name in names}
        nodes = [(Rule(), np.flatnonzero(rng.random(len(targets)) < 0.7), depth)]
        while nodes:
            rule, rows, depth_left = nodes.pop()
            if depth_left and (
                split := _find_best_split(feature_subset, rows, residuals, hessians)
            ):
                for condition in (split, split._replace(above=False)):
                    child = rule.narrowed(condition)
                    nodes.append(
                        (child, rows[condition.holds(features)[rows]], depth_left - 1)
                    )
                    yield child
            elif rule.conditions:
                leaf_value = residuals[rows].sum() / (hessians[rows].sum() + 1)
                margins[rule.holds(features)] += _LEARNING_RATE * leaf_value


def _find_best_split(
    features: FeatureColumns,
    rows: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> Condition | None:
    """Return the split of `rows` with the highest second-order gain in log loss, if any."""
    best_split, best_gain = None, 1e-3
    for name, column in features.items():
        sorted_rows = rows[np.argsort(column[rows])]
        values = column[sorted_rows]
        splits = np.flatnonzero(values[:-1] < values[1:])
        splits = splits[
            (splits + 1 >= _MIN_LEAF_SIZE) & (splits + _MIN_LEAF_SIZE < len(rows))
        ]
        if not len(splits):
            continue
        cum_resid = np.cumsum(residuals[sorted_rows])
        cum_hess = np.cumsum(hessians[sorted_rows])
        gains = (
            cum_resid[splits] ** 2 / (cum_hess[splits] + 1)
            + (cum_resid[-1] - cum_resid[splits]) ** 2
            / (cum_hess[-1] - cum_hess[splits] + 1)
            - cum_resid[-1] ** 2 / (cum_hess[-1] + 1)
        )
        if gains.max() > best_gain:
            split_idx = splits[gains.argmax()]
            best_gain = gains.max()
            best_split = Condition(
                name, True, float(values[split_idx : split_idx + 2].mean())
            )
    return best_split


def _select_rules(
    rules: list[Rule], features: FeatureColumns, targets: np.ndarray, lasso: float
) -> QualityModel:
    # Deduplicate rules that match the same examples, keeping the shortest.
    longest_first = sorted(rules, key=lambda rule: -len(rule.conditions))
    rules = list(
        {rule.holds(features).tobytes(): rule for rule in longest_first}.values()
    )
    matrix = np.column_stack([*(rule.holds(features) for rule in rules), targets == 1])
    # Many examples match the same rules, so fit identical rows as a single weighted row.
    _, unique_indices, counts = np.unique(
        np.packbits(matrix, axis=1), axis=0, return_index=True, return_counts=True
    )
    rows = matrix[unique_indices].astype(float)
    weights, intercept = fit_logistic(
        rows[:, :-1], rows[:, -1], counts=counts, lasso=lasso, steps=1500
    )
    return QualityModel({r: w for r, w in zip(rules, weights.tolist()) if w}, intercept)
