"""Vectorized Viterbi search over the lattices of many short words, one position at a time.

Within a batch, each letter gets an integer id, and an n-gram packs those ids into one integer.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from gangway.llm.ragged import (
    code_points,
    from_code_points,
    is_alpha,
    lengths_of,
    lengths_to_offsets,
    parent_indices,
    local_indices,
)

# Number of preceding characters used to predict the next one.
CONTEXT_LENGTH = 4
# Interpolation weight given to each longer context that the model has seen.
LONGER_CONTEXT_WEIGHT = 0.8
UNSEEN_LETTER_PROBABILITY = 1e-5
BEAM_THRESHOLD = 20.0

# A packed n-gram, or a word index packed with a context, must fit in 63 bits.
_BITS, _BATCH_WORDS = 12, 1 << 13
_CONTEXT_BITS = CONTEXT_LENGTH * _BITS
_BATCH_ARCS = 1 << 19
_NOTHING, _SPACE = 0, 1
# Sentinel for an unused n-gram: two spaces, which never occur in a word.
_NO_NGRAM = _SPACE << _BITS | _SPACE

# A possible replacement for a character, and its substitution cost.
Candidate = tuple[str, float]
# Maps a word to the candidates for each of its characters. Must treat all letters identically.
Lattice = Callable[[str], Iterable[list[Candidate]]]


class _Arcs(NamedTuple):
    """Transitions from ``source`` to ``target`` states at one position, across all words."""

    word: np.ndarray
    source: np.ndarray
    target: np.ndarray
    reading: np.ndarray
    ngram: np.ndarray


@dataclass(frozen=True)
class _Lattices:
    """The position count per word (including a trailing space) and the candidates per position."""

    sizes: np.ndarray
    choices: np.ndarray
    codes: np.ndarray
    costs: np.ndarray
    alphabet: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, lattice: Lattice) -> "_Lattices":
        """Build the lattices for a batch of words.

        Runs of the same letter are masked with alternating X and Y placeholders, so words with the
        same pattern share a lattice.
        """
        sizes = pc.utf8_length(words).to_numpy() + 1
        text = code_points(" ".join([*words.to_pylist(), ""]))
        offsets = lengths_to_offsets(sizes)
        run_ids = np.cumsum(text != np.roll(text, 1))
        placeholders = (
            ord("X") + (run_ids - np.repeat(run_ids[offsets[:-1]], sizes)) % 2
        )
        patterns = from_code_points(
            np.where(is_alpha(text), placeholders, text), offsets
        )
        patterns = pc.dictionary_encode(patterns)
        templates = [
            [
                [(ord(c or "\0"), cost) for c, cost in options]
                for options in [*lattice(s), [(" ", 0.0)]]
            ]
            for s in pc.utf8_slice_codeunits(patterns.dictionary, 0, -1).to_pylist()
        ]
        candidate_type = pa.struct({"code": pa.uint32(), "cost": pa.float64()})
        candidates = (
            pa.array(templates, pa.list_(pa.list_(candidate_type)))
            .take(patterns.indices)
            .flatten()
        )
        n_candidates = lengths_of(candidates)
        codes, costs = (field.to_numpy() for field in candidates.flatten().flatten())
        codes = np.where(
            np.isin(codes, code_points("XY")), np.repeat(text, n_candidates), codes
        )
        alphabet = np.union1d(code_points("\0 "), pd.unique(codes[is_alpha(codes)]))
        return cls(sizes, n_candidates, codes, costs, alphabet)

    def numbers(self, codes: np.ndarray) -> np.ndarray:
        """Map code points to character ids. Non-letters other than NUL are word boundaries."""
        is_boundary = ~is_alpha(codes) & (codes != 0)
        return np.where(is_boundary, _SPACE, np.searchsorted(self.alphabet, codes))

    def unfold(self) -> list[_Arcs] | None:
        """Return the arcs at each position, or None if the batch is too large to search at once."""
        if len(self.alphabet) > 1 << _BITS:
            return None
        word_offsets = lengths_to_offsets(self.sizes)
        candidate_offsets = lengths_to_offsets(self.choices)
        char_ids = self.numbers(self.codes)
        layers = []
        arc_budget = _BATCH_ARCS
        word = np.arange(len(self.sizes))
        context = np.full(len(self.sizes), _SPACE)
        for position in range(self.sizes.max()):
            active_states = np.flatnonzero(self.sizes[word] > position)
            flat_positions = word_offsets[word[active_states]] + position
            n_candidates = self.choices[flat_positions]
            arc_budget -= n_candidates.sum()
            if arc_budget < 0 and len(self.sizes) > 1:
                return None
            source = np.repeat(active_states, n_candidates)
            candidate = np.repeat(
                candidate_offsets[flat_positions], n_candidates
            ) + local_indices(n_candidates)
            word = word[source]
            prev_context = context[source]
            char_id = char_ids[candidate]
            ngram = np.where(
                char_id == _NOTHING, _NO_NGRAM, prev_context << _BITS | char_id
            )
            next_context = np.where(
                char_id == _SPACE, _SPACE, _ngram_suffix(ngram, CONTEXT_LENGTH)
            )
            next_context = np.where(char_id == _NOTHING, prev_context, next_context)
            target, states = pd.factorize(word << _CONTEXT_BITS | next_context)
            layers.append(_Arcs(word, source, target, candidate, ngram))
            word = states >> _CONTEXT_BITS
            context = _ngram_suffix(states, CONTEXT_LENGTH)
        return layers


class Trellis:
    """All paths through a batch of lattices, and the ``ngrams`` whose counts score them."""

    def __init__(self, lattices: _Lattices, layers: list[_Arcs]):
        self._lattices, self._layers = lattices, layers
        self._steps, full_ngrams = pd.factorize(
            np.concatenate([arcs.ngram for arcs in layers])
        )
        self._is_free = full_ngrams == _NO_NGRAM
        # For each context length: the context alone, then the context plus the next character.
        parts = [
            np.where(full_ngrams >> size * _BITS > 0, part, _NO_NGRAM)
            for size in range(CONTEXT_LENGTH + 1)
            for part in (
                _ngram_suffix(full_ngrams >> _BITS, size),
                _ngram_suffix(full_ngrams, size + 1),
            )
        ]
        ngram_ids, self._packed = pd.factorize(
            np.concatenate(parts), size_hint=2 * len(full_ngrams)
        )
        self._parts = ngram_ids.reshape(CONTEXT_LENGTH + 1, 2, -1)
        char_ids = _ngram_suffix(
            self._packed[:, None] >> _BITS * np.arange(CONTEXT_LENGTH, -1, -1), 1
        )
        offsets = (CONTEXT_LENGTH + 1) * np.arange(len(char_ids) + 1)
        self.ngrams = from_code_points(lattices.alphabet[char_ids.ravel()], offsets)

    def __len__(self) -> int:
        return len(self._lattices.sizes)

    def best(self, counts: np.ndarray, spellings: pa.ListArray) -> pa.Array:
        """Return the lowest-cost decoding of each word, given the ``counts`` of the ``ngrams``.

        Scoring is leave-one-out: a word's own ``spellings`` (``n`` occurrences of each ``key``) are
        subtracted from the counts.
        """
        sizes, layers = self._lattices.sizes, self._layers
        layer_ends = np.cumsum([len(arcs.word) for arcs in layers])
        surprisals = np.split(self._surprises(counts, spellings), layer_ends[:-1])
        state_cost = np.zeros(len(sizes))
        backpointers = []
        for position, (arcs, surprisal) in enumerate(zip(layers, surprisals)):
            path_cost = state_cost[arcs.source]
            beam = np.where(sizes == position + 1, np.inf, BEAM_THRESHOLD)[arcs.word]
            path_cost[
                path_cost >= _min_per_group(arcs.word, path_cost)[arcs.word] + beam
            ] = np.inf
            total_cost = path_cost + self._lattices.costs[arcs.reading] + surprisal
            state_cost = _min_per_group(arcs.target, total_cost)
            best_arcs = np.flatnonzero(total_cost == state_cost[arcs.target])
            backpointers.append(_min_per_group(arcs.target[best_arcs], best_arcs))

        offsets = lengths_to_offsets(sizes)
        state = np.zeros(len(sizes), np.int64)
        decoded = np.zeros(offsets[-1], np.uint32)
        for position, arcs in reversed([*enumerate(layers)]):
            is_final = sizes[arcs.word] == position + 1
            words = np.flatnonzero(sizes > position)
            state[arcs.word[is_final]] = arcs.target[is_final]
            path_arcs = backpointers[position][state[words]]
            decoded[offsets[words] + position] = self._lattices.codes[
                arcs.reading[path_arcs]
            ]
            state[words] = arcs.source[path_arcs]
        decoded[offsets[1:] - 1] = 0
        return from_code_points(decoded, offsets)

    def _surprises(self, counts: np.ndarray, spellings: pa.ListArray) -> np.ndarray:
        """Return the surprisal of each arc under the character model."""
        base_surprisals = _compute_surprisal(counts[pair] for pair in self._parts)
        surprisals = np.where(self._is_free, 0.0, base_surprisals)[self._steps]
        word = np.concatenate([arcs.word for arcs in self._layers])
        discounted_arcs = np.flatnonzero(
            (lengths_of(spellings) > 0)[word] & ~self._is_free[self._steps]
        )
        keys, discounts = self._discounts(spellings)
        word, ngram_ids = word[discounted_arcs] << 32, self._steps[discounted_arcs]
        surprisals[discounted_arcs] = _compute_surprisal(
            [
                counts[part] - discounts[keys.get_indexer(word | part)]
                for part in pair[:, ngram_ids]
            ]
            for pair in self._parts
        )
        return surprisals

    def _discounts(self, spellings: pa.ListArray) -> tuple[pd.Index, np.ndarray]:
        """Return (word, n-gram) keys and the count that the word's spellings contributed to each.

        The counts end with an extra 0, which serves as the default for missing keys.
        """
        keys, n = (pc.struct_field(spellings.flatten(), name) for name in ("key", "n"))
        sizes = pc.utf8_length(keys).to_numpy() + 2
        char_ids = self._lattices.numbers(
            code_points("".join(map(" {} ".format, keys.to_pylist())))
        )
        positions = local_indices(sizes)
        window = np.zeros_like(char_ids)
        ngrams = []
        ends = []
        for size in range(CONTEXT_LENGTH + 2):
            ends.append(np.flatnonzero(positions >= max(size - 1, 1)))
            ngrams.append(window[ends[-1]])
            window = (
                np.roll(_ngram_suffix(window, CONTEXT_LENGTH), 1) << _BITS | char_ids
            )
        spelling_ids = parent_indices(sizes)[np.concatenate(ends)]
        ngram_ids = pd.Index(self._packed).get_indexer(np.concatenate(ngrams))
        pair_ids, pairs = pd.factorize(
            parent_indices(lengths_of(spellings))[spelling_ids] << 32 | ngram_ids
        )
        return pd.Index(pairs), np.bincount(
            pair_ids, n.to_numpy()[spelling_ids], len(pairs) + 1
        )


def build_trellises(words: pa.Array, lattice: Lattice) -> Iterator[Trellis]:
    """Yield trellises of bounded size that cover all ``words`` in input order."""
    pending = [
        words[start : start + _BATCH_WORDS]
        for start in range(0, len(words), _BATCH_WORDS)
    ]
    while pending:
        batch = pending.pop(0)
        lattices = _Lattices.of(batch, lattice)
        if layers := lattices.unfold():
            yield Trellis(lattices, layers)
        else:
            pending[:0] = batch[: len(batch) // 2], batch[len(batch) // 2 :]


def _compute_surprisal(counts: Iterable) -> np.ndarray:
    """Compute interpolated surprisal from (context, n-gram) counts, shortest context first."""
    prob = UNSEEN_LETTER_PROBABILITY
    for context_count, ngram_count in counts:
        estimate = ngram_count / np.maximum(context_count, 1)
        prob = prob + np.where(
            context_count > 0, LONGER_CONTEXT_WEIGHT * (estimate - prob), 0.0
        )
    return -np.log(prob)


def _min_per_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum of ``values`` for each group."""
    minimums = np.full(groups.max() + 1, values.max())
    np.minimum.at(minimums, groups, values)
    return minimums


def _ngram_suffix(ngrams: np.ndarray, size: int) -> np.ndarray:
    return ngrams & (1 << size * _BITS) - 1
