"""Vectorised hashing of words and shingles, for use inside tasks.

Texts arrive as Arrow columns; their bytes are hashed with numpy in slices that fit in a
processor's cache, so memory depends on the longest text, not on the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 100_000
# Powers of a hash's base are kept for texts of up to this many bytes.
KEPT_POWERS = 8_000_000
# Groups of 64 cells that tell dissimilar sets apart before they are compared.
MARKS = 16
MARK_NAMES = [f"m{k}" for k in range(MARKS)]
MARK_TYPES = ", ".join(f"{m} long" for m in MARK_NAMES)
SEPARATORS = b" \t\n\v\f\r"

_U = np.uint64
_ODD = _U(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=_U) * _ODD)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


BYTE_VALUES = _byte_values()
IS_SEPARATOR = np.zeros(256, bool)
IS_SEPARATOR[list(SEPARATORS)] = True
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1), modulo 2 ** 64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES), base, _U)
        steps[0] = 1
        have = np.cumprod(steps)
        if n <= KEPT_POWERS:
            _powers[base] = have
    return have[:n]


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, UTF-8 bytes, text offsets in them) for runs of texts.

    A null text counts as empty.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; A-Z count as a-z."""
    total = np.zeros(len(data) + 1, _U)
    np.cumsum(BYTE_VALUES[data] * _power(_BASE, len(data)), out=total[1:])
    raw = (total[ends] - total[starts]) * _power(_INVERSE, len(data) + 1)[starts]
    return mix(raw + (ends - starts).astype(_U) * _ODD)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of some texts, and the number of words before each text."""
    word = ~IS_SEPARATOR[data]
    starts = word.copy()
    starts[1:] &= ~word[:-1]
    ends = word.copy()
    ends[:-1] &= ~word[1:]
    # a text's first byte starts a word even if the text before ended in one
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] = word[edges]
    ends[edges - 1] = word[edges - 1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Of each text, the sorted distinct hashes of its runs of `width` words.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    for _, data, offsets in text_slices(column):
        starts, ends, before = word_spans(data, offsets)
        words = span_hashes(data, starts, ends)
        grams = np.zeros(max(len(words) - width + 1, 0), _U)
        for k in range(width):
            grams = mix(grams + words[k:k + len(grams)] + _ODD)
        for a, b in zip(before[:-1], before[1:]):
            if b - a >= width:
                yield np.unique(grams[a:b - width + 1])
            elif b > a:
                one = np.full(1, b - a, _U)
                for k in range(a, b):
                    one = mix(one + words[k] + _ODD)
                yield one
            else:
                yield grams[:0]


def char_shingles(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                  width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of `width` characters of some spans, and where each span's begin.

    Spans lie in order and have at least one character. One that is shorter than `width`
    has one run, all of it.
    """
    chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    first, last = np.searchsorted(chars, starts), np.searchsorted(chars, ends)
    counts = np.maximum(last - first - width + 1, 1)
    begin = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(begin[-1]) + np.repeat(first - begin[:-1], counts)
    to = np.minimum(at + width, np.repeat(last, counts))
    return span_hashes(data, chars[at], chars[to]), begin


def parity_marks(hashes: np.ndarray, owners: np.ndarray | int = 0, n: int = 1) -> np.ndarray:
    """Whether an odd number of an owner's hashes falls in each of 64 * MARKS cells.

    Owners are numbered from 0 to n - 1; each has a row of MARKS 64-bit integers.
    """
    marks = np.zeros(n * MARKS, _U)
    place = owners * MARKS + (hashes >> _U(6) & _U(MARKS - 1)).astype(np.int64)
    np.bitwise_xor.at(marks, place, _U(1) << (hashes & _U(63)))
    return marks.view(np.int64).reshape(n, MARKS)


def mark_columns(marks: np.ndarray) -> list[pa.Array]:
    return [pa.array(column) for column in marks.T]
