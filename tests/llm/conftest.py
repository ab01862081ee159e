"""Small corpora with odd rows, all made up for the tests."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, node long, stats int"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(words))


def odd_documents() -> list[tuple]:
    rng = random.Random(5)
    base = [sentence(rng, 60) for _ in range(12)]
    texts = [*base, base[0], base[0].upper(), base[1] + " more", "first line\n" + base[2], None, "", "   \n\n ",
             "word", "word", "two words", "a" * 5000, "\n".join([base[3], "", base[3], base[4]]),
             sentence(rng, 30_000), "naïve 中文 text \U0001f600 <|endoftext|> it's  we'll\r\n\t x", "\x00 zero"]
    rows = [(k, t, None if k % 5 == 0 else "en", "made-up", len(t or ""), "k", k, 1) for k, t in enumerate(texts)]
    return [*rows, rows[4], (None, base[5], None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
