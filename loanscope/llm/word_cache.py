"""Fast exact encoding with a public tokenizer file.

The tokenizers library spends most of its time on normalising and merging the
same words again. Texts are therefore cut where byte-level and word-level BPE
never join two tokens: at single spaces and line ends between two other
characters, and between a letter and a mark. Each distinct piece of a batch is
looked up once, and encoded only if it is new. A new piece that is one word of
Latin letters goes straight to the tokenizer's BPE model.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from loanscope.llm.shingles import BYTE_VALUES, flat, span_hashes

#: Pieces remembered in each worker process. When they are that many they become the old ones,
#: and those of them that are met again stay.
MOST_PIECES = 300_000

#: Kinds of bytes.
SPACE, LINE_END, OTHER_SPACE, LETTER, MARK, WIDE = range(1, 7)
_KINDS = bytearray(256)
for _kind, _bytes in {
    OTHER_SPACE: [*range(0x09, 0x0E), *range(0x1C, 0x20)],
    SPACE: b" ",
    LINE_END: b"\n",
    LETTER: [*range(65, 91), *range(97, 123)],
    # Marks that BPE pre-tokenizers always split from a letter before them.
    MARK: b",.!?;:#$%&*",
    # First bytes of the white space beyond ASCII.
    WIDE: b"\xc2\xe1\xe2\xe3",
}.items():
    for _byte in _bytes:
        _KINDS[_byte] = _kind
_WIDE_SPACES = [c.encode() for c in "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"]
#: Sets pieces without a space before them apart from equal ones with a space.
_BARE = np.uint64(0x5851F42D4C957F2D)
_WORD = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")
#: Byte-level BPE writes each byte as a printable character: itself, or the next one from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_LETTERS = dict(zip((b for b in range(256) if b not in _PRINTABLE), range(0x100, 0x200)))


def _lower(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, but for letters before a byte above 127: an accent may join only one of the two cases."""
    capital = (data >= 65) & (data <= 90)
    capital[:-1] &= data[1:] < 128
    return data + (capital.astype(np.uint8) << 5)


def _wide_spaces(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Positions of all bytes of the white space characters that begin at one of ``at``."""
    found = [at[:0]]
    for space in _WIDE_SPACES:
        here = at[at <= len(data) - len(space)]
        for k, byte in enumerate(space):
            here = here[data[here + k] == byte]
        found += [here + k for k in range(len(space))]
    return np.concatenate(found)


class WordCache:
    """Turns texts into token ids, equal to ``Tokenizer.encode(text, add_special_tokens=False).ids``."""

    def __init__(self, path: str, most_pieces: int = MOST_PIECES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = Tokenizer(self.tokenizer.model)
        # Pieces that the tokenizer doesn't tell apart are encoded once.
        bare, spaced, capital = self._ids(self.tokenizer, ["a", " a", "A"])
        self.spaced, self.cased = spaced != bare, capital != bare
        words = [" a", "The", " stra\u00dfe", " \u00c9t\u00e9", "ni\u00f1os"]
        self.direct = self._ids(self.model, map(self._letters, words)) == self._ids(self.tokenizer, words)
        self.most_pieces = most_pieces
        self.pieces: dict[int, bytes] = {}
        self.old: dict[int, bytes] = {}

    @staticmethod
    def _ids(tokenizer: Tokenizer, texts: Iterable[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)]

    def _letters(self, word: str) -> str:
        """The word as a byte-level BPE model reads it."""
        word = word if self.spaced else word.lstrip(" ")
        word = word if self.cased else word.lower()
        if word.isascii():
            return word.replace(" ", chr(_BYTE_LETTERS[0x20]))
        return word.encode().decode("latin-1").translate(_BYTE_LETTERS)

    def _encoded(self, pieces: list[str]) -> list[bytes]:
        """The ids of pieces that aren't known yet."""
        words = [self.direct and _WORD.fullmatch(p, p.startswith(" ")) is not None for p in pieces]
        direct = iter(self._ids(self.model, [self._letters(p) for p, word in zip(pieces, words) if word]))
        others = iter(self._ids(self.tokenizer, [p for p, word in zip(pieces, words) if not word]))
        return [next(direct if word else others) for word in words]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null is empty."""
        data, bounds = flat(texts)
        if not len(data):
            return [b""] * len(texts)
        raw = data.tobytes()
        kinds = np.frombuffer(raw.translate(_KINDS), np.uint8)
        other = (kinds == 0) | (kinds > OTHER_SPACE)
        other[_wide_spaces(data, np.flatnonzero(kinds == WIDE))] = False
        alone = np.zeros(len(data), dtype=bool)
        alone[1:-1] = other[:-2] & other[2:]
        # A space at the edge of a text has no neighbour in it.
        filled = np.diff(bounds) > 0
        first, last = bounds[:-1][filled], bounds[1:][filled]
        alone[first] = alone[last - 1] = False
        cut, line_end = alone & (kinds == SPACE), alone & (kinds == LINE_END)
        letter = kinds == LETTER
        # Letters from U+00C0 to U+00FF end in the byte after C3; 97 and B7 are signs.
        letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        # A piece begins at each text, at a mark after a letter, at and after a line end, and after a cut.
        begins = line_end.copy()
        begins[1:] |= (kinds[1:] == MARK) & letter[:-1] | line_end[:-1]
        begins[first] = False
        stops = np.append(begins | cut, False)
        stops[last] = True
        begins[first] = True
        begins[1:] |= cut[:-1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
        bare = ~cut[starts - 1]
        bare[0] = True
        hashes = span_hashes(data if self.cased else _lower(data), starts, ends, BYTE_VALUES)
        if self.spaced:
            hashes[bare] ^= _BARE
        distinct = pa.array(hashes).dictionary_encode()
        names, kind = distinct.dictionary.to_numpy().tolist(), distinct.indices.to_numpy()
        found = list(map(self.pieces.get, names))
        new = []
        for k in [k for k, ids in enumerate(found) if ids is None]:
            if (ids := self.old.get(names[k])) is None:
                new.append(k)
            else:
                found[k] = self.pieces[names[k]] = ids
        if new:
            where = np.empty(len(names), np.int64)
            where[kind] = np.arange(len(kind))
            at = where[new]
            spans = zip(starts[at].tolist(), ends[at].tolist(), bare[at].tolist())
            pieces = [("" if alone else " ") + raw[a:b].decode() for a, b, alone in spans]
            for k, ids in zip(new, self._encoded(pieces)):
                found[k] = self.pieces[names[k]] = ids
        if len(self.pieces) > self.most_pieces:
            self.old, self.pieces = self.pieces, {}
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids = np.frombuffer(b"".join(found), "<u4")
        lengths = sizes[kind]
        after = np.concatenate([[0], np.cumsum(lengths)])
        out = ids[np.repeat((np.cumsum(sizes) - sizes)[kind] - after[:-1], lengths) + np.arange(after[-1])].tobytes()
        at = (4 * after[np.searchsorted(starts, bounds)]).tolist()
        return [out[a:b] for a, b in zip(at, at[1:])]


@lru_cache(maxsize=1)
def word_cache(path: str) -> WordCache:
    """The encoder of this worker process, which keeps its pieces from one task to the next."""
    return WordCache(path)
