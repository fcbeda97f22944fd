"""Tests that batched decoding reuses work and matches decoding each word or text individually."""

import random
import re
from collections import Counter
from itertools import product

import pytest

from gangway.functions.constants import create_local_df
from gangway.llm import deobfuscation
from gangway.llm.deobfuscation import (
    Decoder,
    lattice,
    fit_character_model,
    with_restored_text,
)
from tests.llm.corpus import generate_text


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    # Synthetic scrambled words, many with repeated letters.
    noise = ["".join(rng.choices("kaloé", k=rng.randrange(2, 8))) for _ in range(600)]
    return [f"{generate_text(rng, 'aa', 30)} {word}" for word in noise]


@pytest.fixture(scope="module")
def model(spark, texts):
    return fit_character_model(
        create_local_df(spark, zip(texts), "text string"), max_ngrams=50
    )


def restored(spark, model, texts):
    docs = spark.createDataFrame([*zip(texts)], "text string")
    return dict(with_restored_text(docs, model).collect())


def test_lattice_is_reused_for_words_with_same_shape(spark, model, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)

    def lattice_spy(word):
        call_count.add(1)
        return lattice(word)

    monkeypatch.setattr(deobfuscation, "lattice", lattice_spy)
    # Synthetic obfuscations.
    words = [
        "{}{}{}{}k4lo".format(*letters)
        for letters in product("bdfgh", "aeiou", "mnprs", "aeiou")
    ]
    assert len(restored(spark, model, words)) == len(words) == 625
    assert 0 < call_count.value < 10


def test_block_decoding_matches_per_word_decoding(spark, texts, model, monkeypatch):
    monkeypatch.setattr(deobfuscation, "_BLOCK_CHARACTERS", 8_000)
    rng, decoder = random.Random(7), Decoder(model)
    word_counts = Counter(re.findall(r"[^\W\d_]+", " ".join(texts).lower()))

    def has_repeated_letter(word):
        return re.search(r"([^\W\d_])\1", word)

    def decode_word(word):
        parts = filter(
            has_repeated_letter, {*re.findall(r"[^\W\d_]+", word)} & word_counts.keys()
        )
        decoded = decoder.decode_discounted(
            word, [(p, word_counts[p], word_counts[p]) for p in parts]
        )
        return (
            decode_word(decoded)
            if decoded != word and has_repeated_letter(decoded)
            else decoded
        )

    # Synthetic corrupted words: mixed, long, with many lattice paths or many distinct letters.
    words = [*filter(has_repeated_letter, word_counts), "k4lo" * 16, "k4lo" * 17]
    words += ["k4" + "".join(rng.choices("kaloé01$*.-", k=6)) for _ in range(300)]
    words += [f"k4{letter}{'*' * 40}" for letter in "bdfghmnprs"]
    words += [
        "4" + "".join(chr(0x4E00 + 60 * i + j) for j in range(60)) for i in range(300)
    ]
    assert restored(spark, model, words) == {word: decode_word(word) for word in words}


def test_words_and_spaced_letters_do_not_cross_document_boundaries(spark, model):
    # Synthetic obfuscations.
    cases = {
        "k a": "k a",
        "l o": "l o",
        "": "",
        "é中𠀀, k4lo": "é中𠀀, kalo",
        "k a l o": "kalo",
    }
    assert restored(spark, model, 20 * [*cases]) == cases
