"""Deterministic random values derived from a seed and a row key.

``rand()`` and ``randomSplit`` depend on partitioning, so a rerun, or a task retried after executor
loss, can produce different values. Hashing the key gives each row the same value regardless of
partitioning or recomputation, and requires no sorting or caching.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from gangway.functions.features import first_matching

DEFAULT_SEED = 42

_DOUBLE_BITS = 53


class RandomColumns:
    """Generates deterministic random columns for rows identified by the ``key`` columns.

    Every method takes a stream name. Streams with different names are independent.
    """

    def __init__(self, seed: int, *key: str):
        if not key:
            raise ValueError("draws need at least one key column")
        self._seed = seed
        self._key = key

    def bits(self, stream: str) -> Column:
        """Return a uniform 64-bit integer."""
        return F.xxhash64(F.xxhash64(F.lit(f"{self._seed}:{stream}")), *self._key)

    def uniform(self, stream: str) -> Column:
        """Return a uniform double in ``[0, 1)``."""
        return (
            F.shiftrightunsigned(self.bits(stream), 64 - _DOUBLE_BITS)
            / 2.0**_DOUBLE_BITS
        )

    def integer(self, stream: str, low: int, high: int) -> Column:
        """Return a uniform 32-bit integer from ``low`` to ``high``, inclusive."""
        if high < low:
            raise ValueError(f"there is no integer from {low} to {high}")
        return (F.pmod(self.bits(stream), F.lit(high - low + 1)) + low).cast("int")

    def real(self, stream: str, low: float, high: float, decimals: int = 2) -> Column:
        """Return a uniform double from ``low`` to ``high``, rounded to ``decimals`` places."""
        scale = 10.0**decimals
        return F.rint((self.uniform(stream) * (high - low) + low) * scale) / scale

    def choice(self, stream: str, values: Sequence) -> Column:
        """Sample one of ``values`` uniformly. A value listed twice is twice as likely."""
        return F.get(F.lit(list(values)), self.integer(stream, 0, len(values) - 1))

    def weighted_choice(self, stream: str, weights: Mapping[str, float]) -> Column:
        """Sample a key of ``weights`` with probability proportional to its weight."""
        total = sum(weights.values())
        if total <= 0 or min(weights.values()) < 0:
            raise ValueError(
                f"weights must not be negative or all zero: {dict(weights)}"
            )
        sample = self.uniform(stream) * total
        *buckets, (last, _) = zip(weights, accumulate(weights.values()))
        return first_matching(
            [(sample < bound, value) for value, bound in buckets], last
        )

    def token(self, stream: str, alphabet: str, length: int) -> Column:
        """Return a string of ``length`` characters sampled from ``alphabet`` with replacement."""
        chars = F.lit(alphabet)
        positions = [
            self.integer(f"{stream}[{i}]", 1, len(alphabet)) for i in range(length)
        ]
        return F.concat(*[F.substring(chars, position, 1) for position in positions])
