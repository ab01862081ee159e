"""Language identification: held-out accuracy on made-up languages, gradients and odd rows."""

import random

import numpy as np
import pyarrow as pa

from starloom.llm import language_id

SCHEMA = "doc_id long, text string, lang string, lang_pred string"
SYLLABLES = {"xa": ["ka", "ro", "mi", "tu"], "yb": ["ää", "st", "en", "sch"], "zc": ["日本", "語", "の", "は"]}


def text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_held_out_languages(spark):
    rng = random.Random(2)
    rows = [(k, text(rng, lang, rng.choice([3, 40, 600])), lang, "clash")
            for k, lang in enumerate(rng.choices(list(SYLLABLES), k=400))]
    odd = [(1000, None, "xa", None), (1001, "", None, None), (1002, "12 :-) 34", "yb", None), (None, rows[0][1], None, None),
           (1003, text(rng, "zc", 60_000), None, None), (0, rows[0][1], None, None), (1004, rows[1][1].upper(), None, None)]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    found = language_id.identify_languages(docs, language_id.learn_languages(docs)).collect()
    assert len(found) == len(rows) + len(odd)
    by_id = {r.doc_id: r for r in found}
    held = [r for r in rows if by_id[r[0]].held_out]
    assert 60 < len(held) < 140
    assert sum(by_id[r[0]].lang_pred == r[2] for r in held) >= 0.98 * len(held)
    assert [(by_id[k].lang_pred, by_id[k].score) for k in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert by_id[1003].lang_pred == "zc" and by_id[1004].lang_pred == rows[1][2]
    assert by_id[None].lang_pred == rows[0][2] and by_id[None].held_out is None
    assert all(0 <= r.score <= 1 for r in found)


def test_without_languages_or_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None, None)], SCHEMA)
    assert [tuple(r)[2:] for r in language_id.identify_languages(docs, language_id.learn_languages(docs)).collect()] == [
        ("und", 0.0)]
    one = spark.createDataFrame([(1, "some text", "en", None)], SCHEMA)
    assert [tuple(r)[2:] for r in language_id.identify_languages(one, language_id.learn_languages(one)).collect()] == [
        ("en", 1.0)]
    empty = docs.limit(0)
    assert language_id.identify_languages(empty, language_id.learn_languages(empty)).count() == 0


def test_gradients_equal_differences():
    rng = np.random.default_rng(5)
    network = language_id.Network(["a", "b", "c"])
    network.weights = [w.astype(np.float64) for w in network.weights]
    rows, labels = rng.integers(0, 256, (5, language_id.WINDOW)).astype(np.uint8), np.array([0, 1, 2, 1, 0])

    def loss():
        return -np.log(network.probabilities(rows)[np.arange(5), labels]).mean()

    for weights, gradient in zip(network.weights, network.gradients(rows, labels)):
        for at in np.argsort(-abs(gradient), axis=None)[:8]:
            place = np.unravel_index(at, weights.shape)
            kept = weights[place]
            weights[place] = kept + 1e-5
            higher = loss()
            weights[place] = kept - 1e-5
            lower = loss()
            weights[place] = kept
            assert abs((higher - lower) / 2e-5 - gradient[place]) < 1e-3 * abs(gradient[place])


def test_windows_cover_whole_texts():
    texts = ["", "a", "b" * 255, "c" * 256, "d" * 257, "e" * 5000]
    for _, data, offsets in language_id.text_slices(pa.array(texts)):
        spans, before = language_id.windows(data, offsets)
        for k, t in enumerate(texts):
            ends = spans[:, before[k]:before[k + 1]] - offsets[k]
            assert ends[0][0] == 0 and ends[1][-1] == len(t)
            assert (ends[0][1:] <= ends[1][:-1] - language_id.REACH + 1).all()
