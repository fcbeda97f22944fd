"""Test documents. All languages, noise and character edge cases are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.functions.constants import create_local_df

SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ren", "sa", "po", "ni"],
    "bb": ["sch", "ür", "eg", "öf", "bd", "wy", "zz", "ach"],
    "cc": ["же", "ну", "да", "вы", "гло", "пи", "рь", "ом"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12 + 34 = 46!",
    "one",
    "One  TWO\tthree",
    "one two three",
    "it's we'll DON'T l'Été, 'S.",
    "<|endoftext|>a <|startoftext|> b<|endoftext|>. <|ENDOFTEXT|>",
    "ΣΑΣ İstanbul ǅ ẞ ß ÀÉ×Þÿ! J\u030c e\u0301 \u0301x",
    "no\xa0break \u2003 em\u2028line\x85 \u3000 end\x1c\x1f \0 \ufeff",
    "漢字かな交じり文 🙂🙂 𝐀𝐁",
    "  spaces   before\n\n\nand after .,!  ",
    "x" * 30_000,
]

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "ids",
    "word",
    "n",
    "group",
    "digest",
    "_digest",
    "_row",
    "_ROW_",
    "_block",
    "_plan",
    "key",
    "position",
    "epoch",
    "shard",
    "size",
    "node",
    "row",
    "label",
    "restored",
    "a.b",
)


def generate_text(rng: random.Random, lang: str, n_words: int) -> str:
    """Generate sentences of random words with one to three syllables each."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in every column, duplicate rows and IDs, and a 4 MB text.

    About a third of the rows share the same text.
    """
    rng = random.Random(1)
    texts = [
        (generate_text(rng, lang, rng.randint(20, 300)), lang)
        for lang in [*SYLLABLES] * 20
    ]
    texts += [(f"{text} {lang}", lang) for text, lang in texts[:15]]
    texts += [texts[20]] * 50 + [(text, None) for text in EDGE_CASE_TEXTS]
    texts.append((generate_text(rng, "aa", 1_000) * 800, "aa"))
    rows = [
        (7 * i - 30, text, lang, rng.choice(["hot", "hot", "a", "b", "", None]))
        for i, (text, lang) in enumerate(texts)
    ]
    rows += [rows[30], rows[31], (rows[32][0], generate_text(rng, "bb", 50), "bb", "a")]
    rows += [
        (None, generate_text(rng, "cc", 50), "cc", "a"),
        (None, *rows[33][1:]),
        (None,) * 4,
    ]
    return [*rows, (2**63 - 1, *rows[34][1:])]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of ``rows`` in a few partitions, adding columns with conflicting names."""
    docs = create_local_df(spark, rows, SCHEMA).coalesce(3)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def components(adjacency: dict) -> list[set]:
    """Find the connected components of an adjacency-list graph using flood fill."""
    result, visited = [], set()
    for start in adjacency:
        if start not in visited:
            component, stack = {start}, [start]
            while stack:
                unvisited = set(adjacency[stack.pop()]) - component
                component |= unvisited
                stack += unvisited
            result.append(component)
            visited |= component
    return result
