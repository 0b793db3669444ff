"""Words of whole texts as flat numpy arrays, read straight from Arrow string buffers.

Texts are cut into words by a table of word bytes (UTF-8; every byte of a non-ASCII character counts as
one kind). No Python string is made per word: a batch of texts becomes word bounds and 64-bit word
hashes, and runs of consecutive words are hashed with prefix sums. Batches are cut into slices of a
megabyte, so a task's memory depends on the longest single text, not on the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_CHUNK = 1 << 18
_U = np.uint64
_BYTE_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_BASES = (0xD6E8FEB86659FD93 | 1, 0xA24BAED4963EE407 | 1)

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

# Word bytes when words are whatever stands between blanks (space and the controls 9 to 13).
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[32, *range(9, 14)]] = False

# Word bytes when words are lower-case ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << max(10, int(n - 1).bit_length())
            for name, b in (("up", self.base), ("down", self.inverse)):
                p = np.full(size, b, dtype=np.uint64)
                p[0] = 1
                setattr(self, name, np.multiply.accumulate(p))
        return self.up[:n], self.down[:n]


_BYTE_POWERS = _Powers(_BYTE_BASE)
_WORD_POWERS = tuple(_Powers(b) for b in _WORD_BASES)


class Words:
    """Words of a slice of texts.

    ``starts`` and ``ends`` bound each word in ``data`` (the bytes of all texts, one after another);
    text ``i`` has the words ``first[i]:first[i + 1]``. Null texts have no words. ``cuts``, if given, marks bytes before
    which a word is cut in two.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray, lower: bool, cuts: Callable[[np.ndarray], np.ndarray] | None = None):
        self.raw, self.offsets = text_bytes(texts)
        self.data = ASCII_LOWER[self.raw] if lower else self.raw
        inside = np.zeros(len(self.data) + 2, dtype=bool)
        inside[1:-1] = word_bytes[self.data]
        opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        ends_of_texts = self.offsets[1:-1]
        for at in (ends_of_texts, np.flatnonzero(cuts(self.data)) if cuts else ends_of_texts[:0]):
            at = at[(at > 0) & (at < len(self.data))]
            opens[at] = inside[1:-1][at]
            closes[at - 1] = inside[1:-1][at - 1]
        self.starts, self.ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self._hashes: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    @property
    def hashes(self) -> np.ndarray:
        if self._hashes is None:
            self._hashes = self._hash()
        return self._hashes

    def _hash(self) -> np.ndarray:
        out = np.empty(len(self), dtype=np.uint64)
        a = 0
        while a < len(self):
            at = self.starts[a]
            b = max(a + 1, int(np.searchsorted(self.ends, at + _CHUNK, side="right")))
            up, down = _BYTE_POWERS.upto(int(self.ends[b - 1] - at) + 1)
            sums = np.zeros(len(up), dtype=np.uint64)
            np.cumsum((self.data[at:self.ends[b - 1]].astype(np.uint64) + _U(1)) * up[:-1], out=sums[1:])
            s, e = self.starts[a:b] - at, self.ends[a:b] - at
            out[a:b] = mix((sums[e] - sums[s]) * down[s])
            a = b
        return out

    def runs(self, starts: np.ndarray, lengths: np.ndarray | int, kind: int = 0) -> np.ndarray:
        """Hashes of runs of consecutive words; ``kind`` 0 or 1 gives two independent hashes."""
        if not len(starts):
            return np.empty(0, dtype=np.uint64)
        if not hasattr(self, "_sums"):
            self._sums = {}
        up, down = _WORD_POWERS[kind].upto(len(self) + 1)
        if kind not in self._sums:
            sums = np.zeros(len(self) + 1, dtype=np.uint64)
            np.cumsum(self.hashes * up[:-1], out=sums[1:])
            self._sums[kind] = sums
        sums = self._sums[kind]
        return mix((sums[starts + lengths] - sums[starts]) * down[starts])

    def windows(self, n: int) -> np.ndarray:
        """First words of all runs of ``n`` words that lie within one text."""
        if len(self) < n:
            return np.empty(0, dtype=np.int64)
        t = self.text_of
        return np.flatnonzero(t[: len(t) - n + 1] == t[n - 1:])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts joined, and the offsets of each text in them; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64, count=texts.offset + len(texts) + 1)[texts.offset:] if len(texts) else np.zeros(1, np.int64)
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return flat[at[0]:at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of ``text``, or of one row if that is longer."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(text))
        a = 0
        while a < batch.num_rows:
            b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + limit, side="right")) - 1)
            yield batch.slice(a, b - a)
            a = b


def signed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark longs."""
    return x.view(np.int64)


def lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """An Arrow list column whose rows take ``counts`` consecutive values each."""
    offsets = np.zeros(len(counts) + 1, dtype=np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values if isinstance(values, pa.Array) else pa.array(values))


def joined(words: Words, keep: np.ndarray) -> pa.Array:
    """For each text, the words marked in ``keep``, joined by one blank."""
    kept = np.flatnonzero(keep)
    text = words.text_of[kept]
    last = np.ones(len(kept), dtype=bool)
    last[:-1] = text[1:] != text[:-1]
    sizes = words.ends[kept] - words.starts[kept] + ~last  # a blank follows all but a text's last word
    upto = np.cumsum(sizes)
    at = np.arange(upto[-1] if len(upto) else 0) + np.repeat(words.starts[kept] - (upto - sizes), sizes)
    out = words.data[np.minimum(at, max(len(words.data) - 1, 0))] if len(at) else np.empty(0, np.uint8)
    out[upto[~last] - 1] = 32
    offsets = np.zeros(len(words.counts) + 1, dtype=np.int64)
    np.cumsum(np.bincount(text, weights=sizes, minlength=len(words.counts)).astype(np.int64), out=offsets[1:])
    return pa.LargeStringArray.from_buffers(len(words.counts), pa.py_buffer(offsets), pa.py_buffer(out)).cast(pa.string())
