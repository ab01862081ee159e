"""Token counts by finite-state transducers compiled from a byte-level BPE vocabulary.

One transducer finds where the tokenizer's pattern splits a text. It has nine states, so
each chunk of text is a map from states to states; maps of neighbouring chunks compose in
a parallel prefix scan, and every chunk then knows the state it starts in. The other reads
the bytes of a word. Its transitions carry the change in the number of tokens. Its states
are compiled when a word first reaches them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.hashing import text_slices
from starloom.llm.merges import Neighbours
from starloom.llm.staging import read_table
from starloom.llm.vocabulary import byte_characters, tokenizer_file

CHUNK = 128
MAX_STATES = 260_000

# Symbols: letters, numbers, other characters, an apostrophe that begins a contraction of
# two or three characters, and white space by whether it is a plain space and whether
# white space or the text's end follows.
LETTER, NUMBER, OTHER, SHORT, LONG, SPACE_LAST, SPACE_MORE, BLANK_LAST, BLANK_MORE = range(9)
# States: what the current word is made of, or how many characters it still takes.
CLOSED, LETTERS, NUMBERS, OTHERS, LEAD, BLANKS, ONE_LEFT, TWO_LEFT = range(8)
FIRST = 16  # added to the symbol of a text's first character


def split_machine() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a word begins, for each state and symbol."""
    follow, begins = np.zeros((8, 32), np.uint8), np.ones((8, 32), bool)
    for state in range(8):
        for symbol, (run, after) in {
            LETTER: ((LETTERS, LEAD), LETTERS), NUMBER: ((NUMBERS, LEAD), NUMBERS), OTHER: ((OTHERS, LEAD), OTHERS),
            SHORT: ((), ONE_LEFT), LONG: ((), TWO_LEFT), SPACE_LAST: ((), LEAD), BLANK_LAST: ((), CLOSED),
            SPACE_MORE: ((BLANKS,), BLANKS), BLANK_MORE: ((BLANKS,), BLANKS),
        }.items():
            if symbol in (SHORT, LONG) and state in (OTHERS, LEAD):
                run, after = (state,), OTHERS
            if state in (ONE_LEFT, TWO_LEFT):
                run, after = (state,), state - 1 if state == TWO_LEFT else CLOSED
            follow[state, symbol], begins[state, symbol] = after, state not in run
    follow[:, FIRST:] = follow[CLOSED, :FIRST]
    return follow, begins


FOLLOW, BEGINS = split_machine()


@lru_cache(maxsize=2)
def character_classes(path: str) -> np.ndarray:
    """LETTER, NUMBER, OTHER or BLANK_MORE for each code point, as the tokenizer sees it.

    The tokenizer may know another edition of Unicode than Python does. So it splits all
    letters and all numbers written in a row, and what breaks a row is asked for alone.
    """
    splits = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
    points = np.arange(0x110000, dtype="<u4")
    points[0xD800:0xE000] = 0
    text = points.tobytes().decode("utf-32-le")
    classes = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind, sample in ((r"\p{L}+", LETTER, "a"), (r"\p{N}+", NUMBER, "1")):
        for found in regex.finditer(pattern, text):
            classes[found.start():found.end()] = kind
        row = "".join(regex.findall(pattern, text))
        for _, (start, end) in splits(row):
            if len(splits(sample + row[start])) > 1:
                classes[[ord(c) for c in row[start:end]]] = OTHER
    for found in regex.finditer(r"\p{White_Space}", text):
        classes[found.start()] = BLANK_MORE
    return classes


def symbols_of(points: np.ndarray, firsts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The split machine's input for some texts' code points; `firsts` are the texts' first positions."""
    n = len(points)
    symbols = classes[points]
    blank = symbols == BLANK_MORE
    last = np.append(~blank[1:], False)
    ends = np.append(firsts[1:], n) - 1
    last[ends] = False
    space = points == 32
    symbols[blank & last] = BLANK_LAST
    symbols[space & blank] = SPACE_MORE
    symbols[space & last] = SPACE_LAST
    quotes = np.flatnonzero(points == ord("'"))
    if len(quotes):
        until = ends[np.searchsorted(firsts, quotes, "right") - 1]
        padded = np.append(points, [0, 0])
        one = np.where(quotes + 1 <= until, padded[quotes + 1], 0)
        two = np.where(quotes + 2 <= until, padded[quotes + 2], 0)
        symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        for a, b in ("re", "ve", "ll"):
            symbols[quotes[(one == ord(a)) & (two == ord(b))]] = LONG
    symbols[firsts] += FIRST
    return symbols


def word_starts(symbols: np.ndarray) -> np.ndarray:
    """Whether a word begins at each character: chunk maps, their prefix scan, then the run."""
    n = len(symbols)
    chunks = -(-n // CHUNK)
    # the padding after the last text changes nothing before it
    grid = np.ascontiguousarray(np.append(symbols, np.zeros(chunks * CHUNK - n, np.uint8)).reshape(chunks, CHUNK).T)
    maps = np.tile(np.arange(8, dtype=np.uint8), (chunks, 1))
    for column in grid:
        maps = FOLLOW[maps, column[:, None]]
    step = 1
    while step < chunks:
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step].astype(np.intp), 1)
        step *= 2
    state = np.append(np.uint8(CLOSED), maps[:-1, CLOSED])
    begins = np.empty((CHUNK, chunks), bool)
    for k, column in enumerate(grid):
        begins[k] = BEGINS[state, column]
        state = FOLLOW[state, column]
    return begins.T.reshape(-1)[:n]


class WordCounter:
    """The transducer from a word's bytes to its number of tokens.

    A state holds the starts that a token under way may have: how many bytes ago, the
    token before it, and how many tokens fewer there were.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        to_byte = byte_characters()
        added = {t["content"] for t in model["added_tokens"]}
        self.special = sorted(added, key=len, reverse=True)
        self.tokens = {bytes(to_byte[c] for c in t) for t in model["model"]["vocab"] if t not in added}
        self.begun = {t[:k] for t in self.tokens for k in range(1, len(t))}
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"])
        ranks = {(bytes(to_byte[c] for c in a), bytes(to_byte[c] for c in b)): r for r, (a, b) in enumerate(merges)}
        self.neighbours = Neighbours(lambda a, b: ranks.get((a, b)), lambda t: [t[k:k + 1] for k in range(len(t))])
        self.reset()

    def reset(self) -> None:
        start = (b"", ((0, None, 0),))
        self.states, self.number = [start], {start: 0}
        self.columns = np.full(256, -1, np.int64)
        self.table = np.full((4096, 64), -1, np.int32)  # next state * 64 + tokens gained + 32

    def compile(self, state: int, byte: int) -> None:
        if self.columns[byte] < 0:
            self.columns[byte] = self.columns.max() + 1
            if self.columns[byte] >= self.table.shape[1]:
                self.table = np.hstack([self.table, np.full_like(self.table, -1)])
        tail, starts = self.states[state]
        tail += bytes([byte])
        for ago, before, fewer in starts:
            token = tail[len(tail) - ago - 1:]
            if token in self.tokens and (before is None or self.neighbours.apart(before, token)):
                gained = 1 - fewer
                break
        live = tuple((ago + 1, before, fewer + gained) for ago, before, fewer in starts
                     if tail[len(tail) - ago - 1:] in self.begun)
        after = (tail[len(tail) - max((a for a, _, _ in live), default=0):], (*live, (0, token, 0)))
        if (number := self.number.get(after)) is None:
            number = self.number[after] = len(self.states)
            self.states.append(after)
            if number >= len(self.table):
                self.table = np.vstack([self.table, np.full_like(self.table, -1)])
        self.table[state, self.columns[byte]] = number * 64 + gained + 32

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of each word, all words read in step, longest first."""
        if len(self.states) > MAX_STATES:
            self.reset()
        lengths = ends - starts
        order = np.argsort(-lengths, kind="stable")
        at, lengths = starts[order], lengths[order]
        state, total = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        active = np.searchsorted(-lengths, -np.arange(1, (lengths[0] if len(lengths) else 0) + 1), "right")
        for k, n in enumerate(active.tolist()):
            read = data[at[:n] + k]
            column = self.columns[read]
            move = self.table[state[:n], column]
            missing = np.flatnonzero((move < 0) | (column < 0))
            if len(missing):
                for pair in np.unique(state[missing] * 256 + read[missing]).tolist():
                    self.compile(*divmod(pair, 256))
                move = self.table[state[:n], self.columns[read]]
            state[:n] = move >> 6
            total[:n] += (move & 63) - 32
        result = np.empty_like(total)
        result[order] = total
        return result


@lru_cache(maxsize=2)
def word_counter(path: str) -> WordCounter:
    return WordCounter(path)


def count_tokens(column: pa.Array, path: str) -> np.ndarray:
    """Tokens of each text; a null text has none. Special tokens in a text count as one each."""
    counter = word_counter(path)
    counts = np.zeros(len(column), np.int64)
    if counter.special:
        either = regex.compile("|".join(map(regex.escape, counter.special)))
        marked = pc.match_substring_regex(column.fill_null(""), either.pattern).to_numpy(zero_copy_only=False)
        if marked.any():
            texts, owners, parts = column.to_pylist(), [], []
            for k in np.flatnonzero(marked).tolist():
                split = either.split(texts[k])
                counts[k] = len(split) - 1
                owners += [k] * len(split)
                parts += split
                texts[k] = ""
            np.add.at(counts, owners, count_tokens(pa.array(parts, pa.string()), path))
            return counts + count_tokens(pa.array(texts, pa.string()), path)
    for first, data, offsets in text_slices(column):
        if not len(data):
            continue
        begin = np.flatnonzero((data & 0xC0) != 0x80)
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), "<u4")
        filled = np.flatnonzero(np.diff(offsets))
        words = begin[word_starts(symbols_of(points, np.searchsorted(begin, offsets[filled]),
                                              character_classes(path)))]
        tokens = counter.count(data, words, np.append(words[1:], len(data)))
        total = np.concatenate([[0], np.cumsum(tokens)])
        counts[first:first + len(offsets) - 1] += np.diff(total[np.searchsorted(words, offsets)])
    return counts


def with_token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit for each row, by a byte-level BPE file.

    Whole texts count, without tokens that a model adds around them. A null text counts
    as empty.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(count_tokens(batch.column(2), tokenizer))],
                ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return (rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document in the 50k byte-level vocabulary, and whether they exceed 1024."""
    return with_token_counts(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
