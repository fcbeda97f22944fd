"""Quality scores from a sparse ensemble of rules (Friedman and Popescu, 2008).

Small boosted trees are grown on text statistics, and the path to each of their nodes becomes a
rule such as ``symbol_share > 0.1 AND n_words > 20``. A lasso logistic regression keeps the few
rules that matter. These are compiled into one column expression, which people can also read.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gangway.functions.draws import DEFAULT_SEED
from gangway.functions.metrics import sigmoid
from gangway.llm.classifiers import fit_lasso, sample_labelled_docs, logistic
from gangway.llm.tables import unique_column_name
from gangway.llm.text_statistics import STATISTICS, text_statistics

_ROWS_PER_TREE = 4_000
_FEATURES_PER_SPLIT = 5
_MIN_ROWS_PER_LEAF = 2
_LEARNING_RATE = 0.2


class Condition(NamedTuple):
    """A statistic is ``above`` a bound, or else at most that."""

    statistic: str
    above: bool
    bound: float

    def holds(self, statistics: Column | np.ndarray) -> Column | np.ndarray:
        """The test on a struct column or on a structured array."""
        value = statistics[self.statistic]
        return value > self.bound if self.above else value <= self.bound

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.bound:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Log-odds of good quality: the ``intercept`` plus the ``weights`` of the rules that hold."""

    intercept: float
    weights: dict[Rule, float]

    def margin(self, statistics: Column) -> Column:
        """The log-odds as an expression over a ``text_statistics`` column."""
        terms = [
            F.when(_evaluate_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return _pairwise_sum([F.lit(self.intercept), *terms])

    def __str__(self) -> str:
        rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.2f} if {' AND '.join(map(str, rule))}" for rule, weight in rules
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    n_trees: int = 40,
    depth: int = 3,
    lasso: float = 0.03,
    seed: int = DEFAULT_SEED,
) -> RuleEnsemble:
    """Fit the rules on at most ``max_rows`` random documents whose ``quality`` label is 0 or 1.

    The penalty is ``lasso`` times the root of their number, which is how chance patterns grow.
    Without such documents every score is 0.5, and with one kind of label it leans to that label.
    """
    sample = sample_labelled_docs(docs, labels, "quality", max_rows, seed)
    table = (
        sample.select(text_statistics().alias("s"), "label")
        .select("s.*", "label")
        .toArrow()
    )
    # Sorted, so that the fit does not depend on the order in which the rows arrive.
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    *columns, is_good = (column.to_numpy() for column in table.columns)
    statistics = np.rec.fromarrays(columns, names=STATISTICS)

    # Of rules that pick the same rows, the shortest stands for all.
    paths = _generate_boosted_rules(
        statistics, is_good, n_trees, depth, np.random.default_rng(seed)
    )
    by_rows: dict[bytes, Rule] = {}
    for rule in sorted(paths, key=len):
        by_rows.setdefault(
            np.packbits(_evaluate_rule(rule, statistics)).tobytes(), rule
        )
    rules = list(by_rows.values())

    picked = [np.flatnonzero(_evaluate_rule(rule, statistics)) for rule in rules]
    ones = np.ones(len(is_good))
    penalty = lasso * len(is_good) ** 0.5
    intercept, weights = fit_lasso(
        [(rows, ones[: len(rows)]) for rows in picked], is_good, penalty
    )
    return RuleEnsemble(
        intercept, {rule: float(w) for rule, w in zip(rules, weights) if w}
    )


def with_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score``, the chance of good quality, judged by the whole text alone.

    A null text is scored as an empty one, and equal texts get equal scores.
    """
    name = unique_column_name(docs, "statistics")
    measured = docs.withColumn(name, text_statistics())
    return measured.withColumn("score", sigmoid(model.margin(F.col(name)))).drop(name)


def _evaluate_rule(rule: Rule, statistics: Column | np.ndarray) -> Column | np.ndarray:
    return reduce(and_, [condition.holds(statistics) for condition in rule])


def _pairwise_sum(terms: list[Column]) -> Column:
    """Added by halves, as a chain of hundreds of terms would be too deep for the analyzer."""
    half = len(terms) // 2
    return (
        _pairwise_sum(terms[:half]) + _pairwise_sum(terms[half:]) if half else terms[0]
    )


def _generate_boosted_rules(
    statistics: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    random: np.random.Generator,
) -> Iterator[Rule]:
    """The path to every node of trees that each fit what the earlier ones left unexplained."""
    margins = np.zeros(len(labels))
    for _ in range(n_trees):
        chances = logistic(margins)
        residuals = labels - chances
        variances = chances * (1 - chances)
        rows = random.permutation(len(labels))[
            : min(_ROWS_PER_TREE, len(labels) * 3 // 4)
        ]
        paths = list(_grow_tree(statistics[rows], residuals[rows], (), depth, random))
        yield from paths
        for leaf in sorted(set(paths) - {path[:-1] for path in paths}):
            inside = _evaluate_rule(leaf, statistics)
            step = residuals[inside].sum() / (variances[inside].sum() + 1)
            margins[inside] += _LEARNING_RATE * step


def _grow_tree(
    statistics: np.ndarray,
    residuals: np.ndarray,
    path: Rule,
    depth: int,
    random: np.random.Generator,
) -> Iterator[Rule]:
    """The paths below ``path`` in a least-squares regression tree."""
    if len(path) == depth or len(residuals) < 2 * _MIN_ROWS_PER_LEAF:
        return
    names = random.choice(STATISTICS, _FEATURES_PER_SPLIT, replace=False).tolist()
    gain, bound, name = max(
        (*_find_best_split(statistics[name], residuals), name) for name in names
    )
    if gain > 1e-9:
        for above in (False, True):
            condition = Condition(name, above, bound)
            inside = condition.holds(statistics)
            longer = (*path, condition)
            yield longer
            yield from _grow_tree(
                statistics[inside], residuals[inside], longer, depth, random
            )


def _find_best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """The most that a cut lowers the squared error, and that cut, midway between two values."""
    order = np.argsort(values, kind="stable")
    values, n, below = values[order], len(values), np.arange(1, len(values))
    gains = (
        np.cumsum(residuals[order] - residuals.mean())[:-1] ** 2
        * n
        / (below * (n - below))
    )
    gains *= (values[:-1] < values[1:]) & (
        np.minimum(below, n - below) >= _MIN_ROWS_PER_LEAF
    )
    best = gains.argmax()
    return float(gains[best]), float(values[best] + values[best + 1]) / 2
