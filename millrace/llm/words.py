"""Words of many texts at once, as NumPy arrays over one shared byte buffer.

Text operators read Arrow batches. Handling one text after another in Python
would cost more than the work itself, so a batch is cut into blocks of whole
texts (half a megabyte each; a longer text is a block of its own) and every
step runs over all words of a block together. Words and word sequences are
named by 64-bit fingerprints: a polynomial over the bytes, modulo 2**64,
whose prefix sums give the value of any slice in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

#: Space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xC2B2AE3D27D4EB4F


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << int(n).bit_length()
            tables = []
            for base in (self.base, self.inverse):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                tables.append(np.multiply.accumulate(steps))
            self.up, self.down = tables
        return self.up, self.down


_byte_powers, _word_powers = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)
_PLAIN = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _PLAIN.copy()
_FOLDED[65:91] = _PLAIN[97:123]  # A-Z count as a-z


def slice_hashes(values: np.ndarray, powers: _Powers, starts, ends) -> np.ndarray:
    """Fingerprints of ``values[start:end]`` for each pair, independent of position."""
    up, down = powers.to(len(values) + 1)
    sums = np.empty(len(values) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class WordSlices:
    """Fingerprints of many slices of one sequence of word fingerprints, and how far slices agree."""

    def __init__(self, words: np.ndarray):
        up, self.down = _word_powers.to(len(words) + 1)
        self.sums = np.append(np.uint64(0), np.cumsum(words * up[: len(words)]))

    def of(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Fingerprints of ``length`` words from each start on, comparable among equal lengths."""
        return (self.sums[starts + length] - self.sums[starts]) * self.down[starts]

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """For how many words, up to ``most``, the sequences agree from ``a`` and ``b`` on, or before them."""
        agreed = np.zeros(len(a), np.int64)
        step = 1 << int(most.max(initial=0)).bit_length()
        while step := step // 2:
            rows = np.flatnonzero(agreed + step <= most)
            x, y = (side[rows] + (-agreed[rows] - step if back else agreed[rows]) for side in (a, b))
            agreed[rows[self.of(x, step) == self.of(y, step)]] += step
        return agreed


@dataclass
class Block:
    """Whole texts side by side: ``data[offsets[i]:offsets[i + 1]]`` is text ``row + i``.

    ``starts`` and ``ends`` bound every word; words ``first[i]`` up to
    ``first[i + 1]`` belong to text ``i``.
    """

    row: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        """Words in each text."""
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts), self.counts)

    def word_hashes(self, fold_case: bool = False) -> np.ndarray:
        values = (_FOLDED if fold_case else _PLAIN)[self.data]
        return slice_hashes(values, _byte_powers, self.starts, self.ends)

    def stem_hashes(self, size: int) -> np.ndarray:
        """Fingerprints of the first ``size`` bytes of each word, without case."""
        ends = np.minimum(self.ends, self.starts + size)
        return slice_hashes(_FOLDED[self.data], _byte_powers, self.starts, ends)

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words, and fingerprints, of all runs of ``size`` words inside one text."""
        lengths = np.maximum(self.counts - size + 1, 0)
        at = spread(self.first[:-1], lengths)
        return at, sequence_hashes(hashes, at, size)


def sequence_hashes(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of ``size`` words in a row, given their own fingerprints."""
    return slice_hashes(words, _word_powers, starts, starts + size)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` for ``lengths[i]`` steps, for every i in turn."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)


class Lookup:
    """Places of fingerprints in a fixed set; a small table turns most others away at once."""

    def __init__(self, members: np.ndarray):
        self.order = np.argsort(members)
        self.members = members[self.order]
        self.near = np.zeros(1 << 20, bool)
        self.near[members >> np.uint64(44)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indices of the values that are members, and each one's place in ``members`` as given."""
        at = np.flatnonzero(self.near[values >> np.uint64(44)])
        place = np.searchsorted(self.members, values[at])
        place = np.minimum(place, max(len(self.members) - 1, 0))
        if len(at):
            hit = self.members[place] == values[at]
            at, place = at[hit], place[hit]
        return at, self.order[place]


#: ASCII characters that are neither letters nor digits.
ASCII_SIGNS = bytes(b for b in range(128) if not chr(b).isalnum())


def separators(gaps: bytes = ASCII_SPACES) -> np.ndarray:
    """Kind of each byte: 0 stands between words, and a word is a run of one other kind."""
    table = np.ones(256, np.uint8)
    table[list(gaps)] = 0
    return table


_SPACES = separators()


def blocks(texts: pa.Array, separator: np.ndarray = _SPACES, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts; a null text has no words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, bounds, data = texts.buffers()
    n = len(texts)
    if not n:
        return
    bounds = np.frombuffer(bounds, width)[texts.offset : texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        upto = int(np.searchsorted(bounds, bounds[row] + size, side="right")) - 1
        upto = min(max(upto, row + 1), n)
        offsets = bounds[row : upto + 1] - bounds[row]
        yield _block(row, data[bounds[row] : bounds[upto]], offsets, separator)
        row = upto


def _block(row: int, data: np.ndarray, offsets: np.ndarray, separator: np.ndarray) -> Block:
    kind = separator[data]
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[offsets] = True  # a word ends with its text
    word = kind != 0
    starts = np.flatnonzero(word & change[:-1])
    ends = np.flatnonzero(word & change[1:]) + 1
    return Block(row, data, offsets, starts, ends, np.searchsorted(starts, offsets))


def join_words(block: Block, kept: np.ndarray) -> pa.Array:
    """The kept words of each text of a block, joined by single spaces."""
    starts = block.starts[kept]
    lengths = block.ends[kept] - starts + 1
    joined = np.append(block.data, np.uint8(32))[spread(starts, lengths)]
    upto = np.append(0, np.cumsum(lengths))
    joined[upto[1:] - 1] = 32
    bounds = upto[np.append(0, np.cumsum(kept))[block.first]]
    last = bounds[1:][np.diff(bounds) > 0] - 1  # the space after a text's last word goes
    inside = np.ones(len(joined), bool)
    inside[last] = False
    bounds = np.append(0, np.cumsum(inside))[bounds].astype(np.int32)
    return pa.StringArray.from_buffers(block.texts, pa.py_buffer(bounds), pa.py_buffer(joined[inside]))
