"""Word and shingle hashes of whole texts, computed with numpy for a batch of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in groups of about this many bytes, which bounds a task's memory.
GROUP_BYTES = 2 << 20
SEGMENT = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += 32
BYTE_VALUES = np.random.default_rng(20_240_601).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUES = BYTE_VALUES[_LOWER]
_BASE, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_UP, _DOWN = _powers(_BASE, SEGMENT), _powers(pow(_BASE, -1, 1 << 64), SEGMENT)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about GROUP_BYTES of ``text``; one longer text is a batch by itself."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        group = np.cumsum(sizes) // GROUP_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts and where each text begins and ends; a null is empty."""
    encoded = [t.as_buffer() if t.is_valid else b"" for t in texts.cast(pa.binary())]
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return np.frombuffer(b"".join(encoded), np.uint8), np.concatenate([[0], np.cumsum(sizes)])


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, A-Z in lower case, and the index of each text's first word."""
    solid = np.concatenate([~_SPACE[data], [False]])
    before = np.concatenate([[False], solid[:-1]])
    before[bounds] = False
    starts = np.flatnonzero(solid & ~before)
    after = np.concatenate([solid[1:], [False]])
    after[bounds[1:] - 1] = False
    ends = np.flatnonzero(solid & ~after) + 1
    return span_hashes(data, starts, ends, _VALUES), np.searchsorted(starts, bounds)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hashes of the spans of ``data``, which don't overlap; ``values`` gives each byte's part."""
    hashes, done = np.empty(len(starts), dtype=np.uint64), 0
    while done < len(starts):
        first = starts[done]
        until = max(done + 1, int(np.searchsorted(ends, first + SEGMENT - 1, side="right")))
        part = values[data[first : ends[until - 1]]]
        up = _UP if len(part) <= SEGMENT else _powers(_BASE, len(part))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * up[: len(part)])])
        a, b = starts[done:until] - first, ends[done:until] - first
        hashes[done:until] = (sums[b] - sums[a]) * _DOWN[a]
        done = until
    return mixed(hashes)


def shingle_sets(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles of ``width`` words.

    A text with fewer words is one shingle; one without words has none.
    """
    words, first = word_hashes(*flat(texts))
    rolled = words.copy()
    for k in range(1, width):
        rolled = mixed(rolled[: len(words) - k] + np.uint64(k)) + words[k:] if len(words) > k else rolled[:0]
    rolled, out = mixed(rolled), []
    for a, b in zip(first.tolist(), first[1:].tolist()):
        if b - a >= width:
            row = np.sort(rolled[a : b - width + 1])
            out.append(row[np.concatenate([[True], row[1:] != row[:-1]])])
        else:
            short = words[a : a + 1]
            for k in range(a + 1, b):
                short = mixed(short + np.uint64(k - a)) + words[k : k + 1]
            out.append(mixed(short ^ np.uint64(b - a)) if b > a else words[:0])
    return out
