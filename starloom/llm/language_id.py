"""Language of texts by a convolutional network over bytes.

The text is cut into windows of fixed length. Filters of several widths slide over a
window's bytes, the strongest response of each goes on, and a softmax layer turns these
into one probability for each language. The network is small enough to train with numpy on
the driver, and runs on blocks of windows inside tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.hashing import text_slices
from starloom.llm.quality import held_out
from starloom.llm.staging import read_table

WINDOW = 256
WIDTHS, FILTERS, DIMENSIONS = (2, 3, 4), 16, 8
REACH = max(WIDTHS)
STRIDE = WINDOW - REACH + 1  # so that no filter misses a place between windows
BLOCK = 16
# Labelled documents that the network is trained on, at most: in all, for each language,
# and the windows taken of each, evenly spread.
MAX_LABELLED, PER_LANGUAGE, WINDOWS_EACH = 20_000, 1_000, 4
EPOCHS, RATE = 3, 0.005
UNDETERMINED = "und"


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each window in `data`, and windows before each text. An empty text has one."""
    sizes = np.diff(offsets)
    counts = np.maximum(-(-(sizes - REACH + 1) // STRIDE), 1)
    before = np.concatenate([[0], np.cumsum(counts)])
    starts = np.repeat(offsets[:-1], counts) + STRIDE * (np.arange(before[-1]) - np.repeat(before[:-1], counts))
    return np.stack([starts, np.minimum(starts + WINDOW, np.repeat(offsets[1:], counts))]), before


def cut(data: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """The windows as rows of WINDOW bytes, filled up with 0."""
    at = spans[0][:, None] + np.arange(WINDOW)
    inside = at < spans[1][:, None]
    at[~inside] = 0
    return np.where(inside, data[at], 0) if len(data) else np.zeros(at.shape, np.uint8)


class Network:
    """A vector for each byte, filters over up to REACH bytes and a layer above their strongest responses."""

    def __init__(self, languages: list[str]):
        rng = np.random.default_rng(0)
        self.languages = languages
        n = len(WIDTHS) * FILTERS
        # narrower filters have no weight on their last bytes
        self.used = np.repeat(np.arange(REACH)[:, None] < np.repeat(WIDTHS, FILTERS), DIMENSIONS, 0)
        self.weights = [w.astype(np.float32) for w in (
            rng.normal(0, 1, (256, DIMENSIONS)), rng.normal(0, 0.2, (REACH * DIMENSIONS, n)) * self.used,
            rng.normal(0, 0.1, (n + 1, len(languages))))]

    def responses(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The vectors around each place of the windows, and each filter's response there."""
        letters = self.weights[0].take(rows.ravel().astype(np.intp), 0)
        around = np.lib.stride_tricks.sliding_window_view(letters.ravel(), REACH * DIMENSIONS)[::DIMENSIONS]
        result = np.empty((rows.size, self.weights[1].shape[1]), letters.dtype)
        np.matmul(around, self.weights[1], out=result[:len(around)])
        return around, result.reshape(*rows.shape, -1)[:, :WINDOW - REACH + 1]

    def top(self, strongest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inputs of the last layer and its probabilities."""
        features = np.hstack([np.maximum(strongest, 0), np.ones((len(strongest), 1), np.float32)])
        scores = features @ self.weights[2]
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return features, scores / scores.sum(1, keepdims=True)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return self.top(self.responses(rows)[1].max(1))[1]

    def gradients(self, rows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss; only the place of a filter's strongest response counts."""
        around, responses = self.responses(rows)
        places = responses.argmax(1)
        features, error = self.top(np.take_along_axis(responses, places[:, None], 1)[:, 0])
        error[np.arange(len(rows)), labels] -= 1
        error /= len(rows)
        back = (error @ self.weights[2].T * (features > 0))[:, :-1]
        places += WINDOW * np.arange(len(rows))[:, None]
        filters = np.einsum("bf,bfd->df", back, around[places]) * self.used
        letters = np.zeros_like(self.weights[0])
        shares = (back[:, :, None] * self.weights[1].T).reshape(-1, DIMENSIONS)
        np.add.at(letters, rows.ravel()[places[:, :, None] + np.arange(REACH)].ravel(), shares)
        return [letters, filters, features.T @ error]

    def train(self, rows: np.ndarray, labels: np.ndarray) -> None:
        """Adam over shuffled blocks of windows."""
        rng = np.random.default_rng(1)
        means, squares = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        steps = 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(rows))
            for at in range(0, len(order), BLOCK):
                steps += 1
                chosen = order[at:at + BLOCK]
                for w, g, m, s in zip(self.weights, self.gradients(rows[chosen], labels[chosen]), means, squares):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= RATE * (m / (1 - 0.9 ** steps)) / (np.sqrt(s / (1 - 0.999 ** steps)) + 1e-8)

    def read(self, column: pa.Array) -> np.ndarray:
        """Mean probabilities of all windows of each text."""
        result = np.zeros((len(column), len(self.languages)))
        for first, data, offsets in text_slices(column):
            spans, before = windows(data, offsets)
            each = np.vstack([self.probabilities(cut(data, spans[:, at:at + BLOCK]))
                              for at in range(0, spans.shape[1], BLOCK)])
            result[first:first + len(offsets) - 1] = np.add.reduceat(each, before[:-1], 0, float) / np.diff(before)[:, None]
        return result


def letters() -> Column:
    return F.lower(F.coalesce("text", F.lit("")))


def has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def learn_languages(docs: DataFrame) -> Network:
    """Train on documents that have a language and a letter and whose id isn't held out.

    Takes at most PER_LANGUAGE documents of each language and MAX_LABELLED in all, those
    of least id hash, and WINDOWS_EACH windows of each.
    """
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, rows = [], []
            for first, data, offsets in text_slices(batch.column(1)):
                spans, before = windows(data, offsets)
                for k, (a, b) in enumerate(zip(before[:-1], before[1:])):
                    chosen = np.unique(np.linspace(a, b - 1, WINDOWS_EACH).astype(int))
                    rows += [row.tobytes() for row in cut(data, spans[:, chosen])]
                    languages += [batch.column(0)[first + k].as_py()] * len(chosen)
            yield pa.RecordBatch.from_pydict({"lang": pa.array(languages, pa.string()),
                                              "bytes": pa.array(rows, pa.binary())})

    known = docs.where("doc_id is not null and lang is not null").where(~held_out())
    counts = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LABELLED)
    # a share of each language's ids, twice as large as wanted, is enough to rank
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    few = (known.select("doc_id", "lang").join(F.broadcast(counts), "lang")
           .where(place * F.col("count") <= (2 * PER_LANGUAGE + 100) * (1 << 30)))
    by_hash = Window.partitionBy("lang").orderBy(place, "doc_id")
    chosen = (few.withColumn("rank", F.row_number().over(by_hash)).where(F.col("rank") <= PER_LANGUAGE)
              .orderBy("rank", place, "doc_id").limit(MAX_LABELLED).select("doc_id").distinct())
    taken = (known.join(F.broadcast(chosen), "doc_id").where(has_letter())
             .select("lang", letters().alias("text")))
    rows = taken.mapInArrow(sample, "lang string, bytes binary").toPandas().sort_values(["lang", "bytes"])
    languages = sorted(rows["lang"].unique())
    network = Network(languages)
    if len(languages) > 1:
        network.train(np.frombuffer(b"".join(rows["bytes"]), np.uint8).reshape(-1, WINDOW),
                      np.searchsorted(languages, rows["lang"]))
    return network


def identify_languages(docs: DataFrame, network: Network) -> DataFrame:
    """doc_id, held_out, lang_pred and score for each row of `docs`.

    The language is the one with the highest mean probability over all windows of the
    text, and score is that mean. A text that is null or has no letter is `und` with
    score 0, and so is every text if no language was learnt. Only the text is looked at.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*network.languages, UNDETERMINED], object)
        for batch in batches:
            means = network.read(batch.column(2)) if network.languages else np.zeros((len(batch), 1))
            known = batch.column(1).to_numpy(zero_copy_only=False) & bool(network.languages)
            best = np.where(known, means.argmax(1), len(names) - 1)
            score = np.where(known, np.clip(means.max(1), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[best], pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), has_letter().alias("known"), letters().alias("text"))
    return (rows.mapInArrow(identify, "doc_id long, lang_pred string, score double")
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from those that name theirs."""
    docs = read_table(spark, folder, "documents")
    return identify_languages(docs, learn_languages(docs))
