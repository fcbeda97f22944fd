"""Rule-based features."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN that returns the value of the first matching rule, else ``default``."""
    expr = None
    for condition, value in rules:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(default) if expr is None else expr.otherwise(default)


def label_by_substring(text: Column, labels: Mapping[str, str], default: str) -> Column:
    """Return the label of the first substring in ``labels`` that ``text`` contains.

    Precedence follows the order of ``labels``, not the match position. Null text gets ``default``.
    """
    rules = [(text.contains(substring), label) for substring, label in labels.items()]
    return first_matching(rules, default)


def label_by_upper_bound(
    value: Column, bounds: Mapping[str, float], default: str, missing: str | None = None
) -> Column:
    """Return the first label whose upper bound is greater than ``value``, else ``default``.

    Null and NaN match no bound, so they get ``missing`` if it is set and ``default`` otherwise.
    """
    rules = [(value < bound, label) for label, bound in bounds.items()]
    if missing is not None:
        rules.append((value.isNull() | F.isnan(value), missing))
    return first_matching(rules, default)


def first_character(text: Column, default: str) -> Column:
    """Return the first code point of ``text``, an empty string if empty, or ``default`` if null."""
    return F.coalesce(F.substring(text, 1, 1), F.lit(default))


def indicator(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)
