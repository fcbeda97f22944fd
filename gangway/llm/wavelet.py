"""Wavelet matrix that stores the token ids of one shard.

Each id is replaced by its frequency rank. Plane 0 stores the most significant bit of every rank;
the ranks are then stably sorted by that bit, and the next plane stores their next bit. Bit vector
rank and select operations map positions between planes, so ids can be read, counted and located
without decoding the sequence. The upper planes are mostly zeros and compress well.
"""

from dataclasses import dataclass, field

import numpy as np

# Each plane is indexed with a cumulative popcount for every block of this many bits.
_BLOCK_BITS = 512
# Sequences are processed in chunks that fit in the CPU cache.
_CHUNK_SIZE = 1 << 16


@dataclass
class WaveletMatrix:
    """A sequence of ``length`` ids from ``alphabet``, stored as concatenated bit ``planes``."""

    length: int
    alphabet: np.ndarray
    planes: np.ndarray
    _blocks: np.ndarray = field(init=False)
    _ones_before: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self._blocks = self.planes.reshape(
            _n_planes(self.alphabet), -1, _BLOCK_BITS // 8
        )
        popcounts = np.bitwise_count(self._blocks.view(np.uint64)).sum(
            axis=2, dtype=np.int64
        )
        self._ones_before = np.pad(popcounts.cumsum(axis=1), [(0, 0), (1, 0)])

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from a non-empty sequence of ids."""
        chunks = [
            slice(start, start + _CHUNK_SIZE)
            for start in range(0, len(ids), _CHUNK_SIZE)
        ]
        n_ids = int(ids.max()) + 1
        counts = sum(np.bincount(ids[chunk], minlength=n_ids) for chunk in chunks)
        alphabet = np.argsort(-counts, kind="stable")[
            : np.count_nonzero(counts)
        ].astype(np.int32)
        id_to_rank = np.zeros(n_ids, np.min_scalar_type(len(alphabet)))
        id_to_rank[alphabet] = np.arange(len(alphabet))

        ranks, planes = id_to_rank[ids], []
        for shift in reversed(range(_n_planes(alphabet))):
            bits = ranks & (1 << shift) != 0
            planes.append(
                np.packbits(np.pad(bits, (0, _BLOCK_BITS - len(bits) % _BLOCK_BITS)))
            )
            zeros = [ranks[chunk].compress(~bits[chunk]) for chunk in chunks]
            ranks = np.concatenate(
                zeros + [ranks[chunk].compress(bits[chunk]) for chunk in chunks]
            )
        return cls(len(ids), alphabet, np.concatenate(planes))

    def to_array(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's sort, starting from the last plane."""
        ranks = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(range(len(self._blocks)))):
            bits = np.unpackbits(self._blocks[plane], count=self.length).view(bool)
            unsorted = np.empty_like(ranks)
            remaining = np.split(ranks, [self._n_zeros(plane)])
            remaining[1] |= 1 << shift
            for start in range(0, self.length, _CHUNK_SIZE):
                chunk = bits[start : start + _CHUNK_SIZE]
                for bit, positions in enumerate(
                    [np.flatnonzero(~chunk), np.flatnonzero(chunk)]
                ):
                    unsorted[start:][positions] = remaining[bit][: len(positions)]
                    remaining[bit] = remaining[bit][len(positions) :]
            ranks = unsorted
        return self.alphabet[ranks]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at ``positions``."""
        ranks = np.zeros(len(positions), np.int64)
        for plane, blocks in enumerate(self._blocks):
            bits = blocks.ravel()[positions // 8] >> (7 - positions % 8) & 1
            ranks = 2 * ranks + bits
            positions = self._down(plane, positions, bits)
        return self.alphabet[ranks]

    def rank(self, token: int, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token`` before each position in ``ends``."""
        if token not in self.alphabet:
            return np.zeros(len(ends), np.int64)
        positions = self._descend(token, np.concatenate([[0], ends]))
        return positions[1:] - positions[0]

    def select(self, token: int, occurrences: np.ndarray) -> np.ndarray:
        """Return the positions of the given zero-indexed ``occurrences`` of ``token``."""
        positions = self._descend(token, np.zeros(1, np.int64)) + occurrences
        for plane, bit in reversed(list(enumerate(self._bits_of(token)))):
            positions = self._up(plane, positions, bit)
        return positions

    def _bits_of(self, token: int) -> list[int]:
        rank = self.alphabet.tolist().index(token)
        return [rank >> shift & 1 for shift in reversed(range(len(self._blocks)))]

    def _descend(self, token: int, positions: np.ndarray) -> np.ndarray:
        for plane, bit in enumerate(self._bits_of(token)):
            positions = self._down(plane, positions, bit)
        return positions

    def _n_zeros(self, plane: int) -> int:
        return self.length - self._ones_before[plane, -1]

    def _down(
        self, plane: int, positions: np.ndarray, bits: np.ndarray | int
    ) -> np.ndarray:
        """Map ``positions`` with the given ``bits`` to their positions in the next plane."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        prefix_masks = np.packbits(
            np.arange(_BLOCK_BITS) < bit_offsets[:, None], axis=1
        )
        ones_in_block = np.bitwise_count(
            self._blocks[plane, blocks] & prefix_masks
        ).sum(1, dtype=np.int64)
        ones = self._ones_before[plane, blocks] + ones_in_block
        return np.where(bits, self._n_zeros(plane) + ones, positions - ones)

    def _up(self, plane: int, positions: np.ndarray, bit: int) -> np.ndarray:
        """Map ``positions`` in the next plane back to ``plane``; the inverse of ``_down``."""
        ones = self._ones_before[plane]
        block_ranks = ones if bit else _BLOCK_BITS * np.arange(len(ones)) - ones
        target_ranks = positions - bit * self._n_zeros(plane)
        blocks = np.searchsorted(block_ranks, target_ranks, "right") - 1
        local_ranks = (
            np.unpackbits(self._blocks[plane, blocks], axis=1) == bit
        ).cumsum(1, np.int16)
        return _BLOCK_BITS * blocks + (
            local_ranks > (target_ranks - block_ranks[blocks])[:, None]
        ).argmax(axis=1)


def _n_planes(alphabet: np.ndarray) -> int:
    return max(len(alphabet) - 1, 1).bit_length()
