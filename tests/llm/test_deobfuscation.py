"""Tests that obfuscated words are restored and plain text is left unchanged."""

import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gangway.functions.constants import create_local_df
from gangway.llm.deobfuscation import (
    Decoder,
    lattice,
    fit_character_model,
    with_restored_text,
)
from tests.llm.corpus import generate_text

# Synthetic insults. One has a rare double letter, and one can be split into common words.
INSULTS = ["blorgish", "snarfle", "grissel", "kalogist"]

LEET = str.maketrans("aeiost", "431057")
OBFUSCATORS = {
    "leetspeak": lambda word: word.translate(LEET),
    "spaces": " ".join,
    "wide spaces": "  ".join,
    "dots": ".".join,
    "spaced leetspeak": lambda word: " ".join(word.translate(LEET)),
    "dashed leetspeak": lambda word: "-".join(word.translate(LEET)),
    "stretched": lambda word: word[:2] + 5 * word[2] + word[3:],
    "doubled": lambda word: "".join(2 * letter for letter in word),
}


@pytest.fixture(scope="module")
def counts(spark):
    rng = random.Random(6)
    texts = [f"{generate_text(rng, 'aa', 60)} gist" for _ in range(300)] + 30 * INSULTS
    return fit_character_model(create_local_df(spark, zip(texts), "text string"))


@pytest.fixture(scope="module")
def decoder(counts):
    return Decoder(counts)


@pytest.mark.parametrize("disguise", OBFUSCATORS)
def test_restores_obfuscated_word_at_any_position(decoder, disguise):
    for word, template in product(
        INSULTS, ["{}", "kalo {} mitu", 'mitu\n{}, kalo "{}"!']
    ):
        obfuscated = template.replace("{}", OBFUSCATORS[disguise](word))
        assert decoder.restore(obfuscated) == template.replace("{}", word)


def test_preserves_plain_text_double_letters_and_numbers(decoder):
    numbers_and_symbols = "(kalo) 1999, 3.50 $ + 1 0 0... mitu!! **kalo** mitu$$$"
    text = "\n".join(
        [generate_text(random.Random(7), "aa", 300), *INSULTS, numbers_and_symbols]
    )
    assert decoder.restore(text) == text


@pytest.mark.parametrize("max_broadcast", [0, 1_000])
def test_collapses_only_spurious_double_letters_in_training_corpus(
    spark, max_broadcast
):
    rng = random.Random(6)
    plain = [f"{generate_text(rng, 'aa', 60)} {word}" for word in 30 * INSULTS]
    # Synthetic obfuscations.
    cases = [
        ("Snaarfle, grrissel.", "snarfle, grissel."),
        (None, ""),
        *zip(plain, plain),
    ]
    docs = create_local_df(spark, cases, "text string, expected string")
    result = with_restored_text(
        docs, fit_character_model(docs), max_broadcast
    ).collect()
    assert len(result) == len(cases)
    assert [row.restored for row in result] == [row.expected for row in result]


def test_ngrams_beyond_broadcast_limit_are_still_used(spark):
    rng = random.Random(6)
    texts = [f"{generate_text(rng, 'aa', 60)} gist {word}" for word in 30 * INSULTS]
    cases = [
        (obfuscate(word), word)
        for word in INSULTS
        for obfuscate in OBFUSCATORS.values()
    ]
    model = fit_character_model(
        create_local_df(spark, zip(texts), "text string"), max_ngrams=20
    )
    result = with_restored_text(
        create_local_df(spark, cases, "text string, word string"), model
    )
    assert sorted(result.select("text", "restored").collect()) == sorted(cases)
    assert dict(model.items())["snarf"] == 30


def test_viterbi_finds_minimum_cost_path(decoder):
    rng = random.Random(8)

    def path_cost(arcs):
        context, total = " ", 0.0
        for candidate, edit_cost in [*arcs, (" ", 0.0)]:
            context, surprisal = decoder.step(context, candidate)
            total += edit_cost + surprisal
        return total

    for _ in range(100):
        word = "".join(rng.choices("k4l0o1$.", k=5))
        paths, decoded = list(product(*lattice(word))), decoder.decode(word)
        matching_paths = [
            path for path in paths if "".join(arc[0] for arc in path) == decoded
        ]
        assert min(map(path_cost, matching_paths)) == pytest.approx(
            min(map(path_cost, paths))
        )


@settings(deadline=None, max_examples=500, database=None)
@given(text=st.text("kaß1$!(*.- ,\n\u200b"))
def test_restore_preserves_commas_and_newlines_and_never_lengthens_text(decoder, text):
    restored = decoder.restore(text)
    assert len(restored) <= len(text)
    assert [c for c in restored if c in ",\n"] == [c for c in text if c in ",\n"]


def test_long_word_is_fully_decoded_but_not_cached(counts):
    decoder = Decoder(counts)
    assert decoder.restore("k4lo" * 2_000) == "kalo" * 2_000
    assert decoder.recall.cache_info().currsize == 0
