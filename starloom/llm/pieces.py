"""SentencePiece encoding and decoding by a streaming Viterbi search.

Of all ways to cut a text into pieces, the search follows those whose neighbours merging
leaves apart. It keeps back-pointers for a window of twice the longest piece. Every path that can
still win then goes through one boundary, and the ids before it are final and leave the
window.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.merges import Neighbours
from starloom.llm.staging import read_table
from starloom.llm.vocabulary import tokenizer_file

SPACE = "▁"
KEEP_WORDS, KEEP_WINDOWS = 400_000, 200_000


class Window:
    """What a search can still use: the open starts of pieces, and the text from the first of them.

    Windows that look alike are one object, which remembers what each next character
    leads to.
    """

    __slots__ = ("text", "starts", "after")

    def __init__(self, text: str, starts: tuple[tuple[int, str | None], ...]):
        # (characters since the start, piece before it), longest first
        self.text, self.starts, self.after = text, starts, {}


class PieceModel:
    """The pieces of a SentencePiece BPE model with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self.library = SentencePieceProcessor(model_file=path)
        size = self.library.get_piece_size()
        names = self.library.id_to_piece(list(range(size)))
        control = {k for k in range(size) if self.library.is_control(k) or self.library.is_unknown(k)}
        self.byte = {int(names[k][3:5], 16): k for k in range(size) if self.library.is_byte(k)}
        self.byte_of = {k: b for b, k in self.byte.items()}
        self.ids = {p: k for k, p in enumerate(names) if k not in control and k not in self.byte_of}
        self.text_of = [None if k in control else p for k, p in enumerate(names)]
        # control pieces stand for nothing
        self.stands_for = pa.array([bytes([self.byte_of[k]]) if k in self.byte_of else (p or "").encode()
                                    for k, p in enumerate(self.text_of)], pa.large_binary())
        self.longest = max(map(len, self.ids))
        self.begun = {p[:k] for p in self.ids for k in range(1, len(p))}
        scores = {p: -self.library.get_score(k) for p, k in self.ids.items()}
        self.neighbours = Neighbours(lambda a, b: scores.get(a + b), list)
        # white space only begins pieces, so a word's first boundary is one for every path
        self.word_bound = not any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.words: dict[str, bytes] = {}
        self.windows: dict[tuple, Window] = {}
        self.first = Window("", ((0, None),))

    def advance(self, window: Window, character: str) -> tuple[Window, str]:
        """The window one character on, and the last piece of the text up to there."""
        text, last, still_open = window.text + character, None, []
        for length, before in window.starts:
            piece = text[len(text) - length - 1:]
            if last is None and (piece in self.ids or len(piece) == 1) and (
                    before is None or self.neighbours.apart(before, piece)):
                last = piece
            if piece in self.begun:
                still_open.append((length + 1, before))
        key = (text[len(text) - max((n for n, _ in still_open), default=0):], (*still_open, (0, last)))
        if len(self.windows) > KEEP_WINDOWS:
            self.windows.clear()
        if (after := self.windows.get(key)) is None:
            after = self.windows[key] = Window(*key)
        window.after[character] = after, last
        return after, last

    def search(self, text: str) -> Iterator[list[int]]:
        """Runs of final ids, in order, for text that has its spaces marked."""
        # the last piece of the text up to each position after `done`
        back: list[str] = []
        done, window, span = 0, self.first, 2 * self.longest
        for at in range(0, len(text), span):
            for character in text[at:at + span]:
                if (step := window.after.get(character)) is None:
                    step = self.advance(window, character)
                window, piece = step
                back.append(piece)
            end = at + span
            if end < len(text):
                common = self.meeting(back, [end - n - done for n, _ in window.starts])
                if common > 0:
                    yield self.path(back, common)
                    del back[:common]
                    done += common
        if back:
            yield self.path(back, len(back))

    @staticmethod
    def meeting(back: list[str], ends: list[int]) -> int:
        """The last boundary that the paths to all these positions share."""
        ends = set(ends)
        while len(ends) > 1:
            last = max(ends)
            ends.remove(last)
            ends.add(last - len(back[last - 1]))
        return ends.pop()

    def path(self, back: list[str], end: int) -> list[int]:
        pieces = []
        while end > 0:
            pieces.append(back[end - 1])
            end -= len(pieces[-1])
        ids: list[int] = []
        for piece in reversed(pieces):
            known = self.ids.get(piece)
            ids += [known] if known is not None else [self.byte[b] for b in piece.encode()]
        return ids

    def packed(self, text: str) -> bytes:
        """The ids that a search finds, as 32-bit integers."""
        return array("i", [k for run in self.search(text) for k in run]).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as 32-bit integers; those of words that came before are remembered."""
        text = self.library.normalize(text)
        if not self.word_bound:
            return self.packed(text)
        if len(self.words) > KEEP_WORDS:
            self.words.clear()
        first, *words = text.split(SPACE)
        runs = list(map(self.words.get, words))
        lead = ""
        if None in runs:
            for k, word in enumerate(words):
                lead += SPACE
                if not word:
                    runs[k] = b""
                    continue
                # a single space before a word goes without saying
                key = word if lead == SPACE else lead + word
                if (known := self.words.get(key)) is None:
                    known = self.packed(lead + word)
                    if len(key) < 64:
                        self.words[key] = known
                runs[k], lead = known, ""
        return b"".join([self.packed(first), *runs, self.packed(lead)])

    def decode_all(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The texts of several runs of ids, which lie one after the other and end at `ends[1:]`."""
        _, offsets, data = self.stands_for.take(pa.array(ids)).buffers()
        offsets = np.frombuffer(offsets, np.int64)[ends]
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(offsets), data])
        try:
            texts = texts.cast(pa.large_string())
        except pa.ArrowInvalid:  # bytes that aren't UTF-8
            return pa.array([self.decode(ids[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:])], pa.string())
        texts = pc.replace_substring(texts, SPACE, " ")
        return pc.replace_substring_regex(texts, r"\A ", "", max_replacements=1).cast(pa.string())

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; bytes that aren't UTF-8 become replacement characters."""
        data = bytearray()
        for k in ids:
            if (b := self.byte_of.get(k)) is not None:
                data.append(b)
            elif (piece := self.text_of[k]) is not None:
                data += piece.encode()
        return data.decode("utf-8", "replace").replace(SPACE, " ").removeprefix(" ")


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def encode_and_decode(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, ids and decoded (the text that the ids give back) for each row.

    Whole texts are encoded, without ids for begin or end. A null text counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                runs = [pieces.encode(t or "") for t in part.column(1).to_pylist()]
                ids = np.frombuffer(b"".join(runs), np.int32)
                ends = np.cumsum([0, *map(len, runs)]) // 4
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                     pieces.decode_all(ids, ends)], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, ids array<int>, decoded string")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as ids of the 32k piece vocabulary, and decoded again."""
    return encode_and_decode(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
