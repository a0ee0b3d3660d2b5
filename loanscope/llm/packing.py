"""Packing of documents into training sequences with bounded-space best fit.

Each partition keeps a fixed number of open windows. A document's full windows
leave at once; its remainder goes to the open window that it fills best. When
it fits none, the fullest window is topped up with its head and leaves, and its
tail is placed anew. What stays open at the end is merged, first inside the
partition and then across groups of partitions.

Every token lies in exactly one piece and no document is dropped. A document
without text is one end token. A last window that can't be filled is cut into
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.shingles import text_groups
from loanscope.llm.storage import stored
from loanscope.llm.word_cache import word_cache

WINDOW = 2048
OPEN_WINDOWS = 32
END_ID = 1
#: Partitions whose last windows are merged in one task: at most this many times WINDOW tokens.
MERGED_PARTITIONS = 64

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
_FIELDS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

Piece = tuple[int, int, int, bytes]  # document, ids before it, ids in the document, its ids


class Packer:
    """Open windows of one partition. ``closed`` holds the sequences that are complete."""

    def __init__(self, window: int = WINDOW, open_windows: int = OPEN_WINDOWS):
        self.window, self.most = 4 * window, open_windows
        self.open: list[list[Piece]] = []
        self.used: list[int] = []
        self.closed: list[list[Piece]] = []

    def add(self, piece: Piece) -> None:
        doc, start, total, ids = piece
        while len(ids) >= self.window:
            self.closed.append([(doc, start, total, ids[: self.window])])
            start, ids = start + self.window // 4, ids[self.window :]
        while ids:
            room = self.window - len(ids)
            fits = [k for k, used in enumerate(self.used) if used <= room]
            if fits:
                at, take = max(fits, key=self.used.__getitem__), len(ids)
                if self.used[at] < room and len(self.open) < self.most:
                    at = self._opened()
            elif len(self.open) < self.most:
                at, take = self._opened(), len(ids)
            else:
                at = max(range(len(self.used)), key=self.used.__getitem__)
                take = self.window - self.used[at]
            self.open[at].append((doc, start, total, ids[:take]))
            self.used[at] += take
            start, ids = start + take // 4, ids[take:]
            if self.used[at] == self.window:
                self.closed.append(self.open.pop(at))
                self.used.pop(at)

    def _opened(self) -> int:
        self.open.append([])
        self.used.append(0)
        return len(self.open) - 1

    def merge(self) -> list[Piece]:
        """Merge the open windows, fullest first, and return the pieces of the last one, if it isn't full."""
        order = sorted(range(len(self.open)), key=self.used.__getitem__, reverse=True)
        rest = [piece for k in order for piece in self.open[k]]
        self.open, self.used, self.most = [], [], 1
        for piece in rest:
            self.add(piece)
        return self.open[0] if self.open else []


def powers_of_two(pieces: list[Piece]) -> list[list[Piece]]:
    """The pieces cut into sequences whose lengths are falling powers of two."""
    left, out = sum(len(p[3]) for p in pieces) // 4, []
    queue = list(reversed(pieces))
    while left:
        size = 1 << (left.bit_length() - 1)
        left -= size
        room, sequence = 4 * size, []
        while room:
            doc, start, total, ids = queue.pop()
            sequence.append((doc, start, total, ids[:room]))
            if len(ids) > room:
                queue.append((doc, start + room // 4, total, ids[room:]))
            room -= min(room, len(ids))
        out.append(sequence)
    return out


def _rows(sequences: list[list[Piece]], first_id: int) -> list[tuple]:
    rows = []
    for k, sequence in enumerate(sequences):
        offset = 0
        for doc, start, total, ids in sequence:
            rows.append((doc, start, len(ids) // 4, zlib.crc32(ids), total, first_id + k, offset))
            offset += len(ids) // 4
    return rows


def pack(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW,
         open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """One row per piece of every row of ``docs`` (``doc_id``, ``text``).

    ``tokenizer`` is a tokenizer file; by default ``byte_bpe_50k.json`` in the
    folder that TOKENIZER_DIR names. Other columns are ignored, a null text is
    empty, repeated rows are packed once each, and a null ``doc_id`` stays null.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, part, made = word_cache(path), Packer(window, open_windows), TaskContext.get().partitionId(), 0
        end = END_ID.to_bytes(4, "little")
        for batch in text_groups(batches):
            for doc, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
                ids += end
                packer.add((doc, 0, len(ids) // 4, ids))
                if len(packer.closed) >= 1000:
                    yield _batch(_rows(packer.closed, (part << 32) + made), part)
                    made += len(packer.closed)
                    packer.closed = []
        left = packer.merge()
        yield _batch(_rows(packer.closed, (part << 32) + made), part)
        yield _batch([(doc, start, len(ids) // 4, 0, total, None, None) for doc, start, total, ids in left], part,
                     [ids for *_, ids in left])

    schema = f"{PIECES}, part int, ids binary"
    first = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(packed, schema), "packed")

    def merged(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        packer = Packer(window, 1)
        for row in rows.sort_values(["part", "doc_id", "start"]).itertuples():
            doc = None if pd.isna(row.doc_id) else int(row.doc_id)
            packer.add((doc, int(row.start), int(row.doc_tokens), row.ids))
        sequences = [*packer.closed, *powers_of_two(packer.merge())]
        made = pd.DataFrame(_rows(sequences, -1 - (int(key[0]) << 32) - len(sequences)), columns=_FIELDS)
        return made.astype({"doc_id": "Int64"})

    # Merged sequences have negative ids, so they never meet those of the partitions.
    last = (first.where("ids is not null").groupBy(F.floor(F.col("part") / MERGED_PARTITIONS).alias("group"))
            .applyInPandas(merged, PIECES))
    return first.where("ids is null").select(*_FIELDS).unionByName(last)


def _batch(rows: list[tuple], part: int, ids: list[bytes] | None = None) -> pa.RecordBatch:
    columns = [pa.array([row[k] for row in rows], pa.int64()) for k in range(len(_FIELDS))]
    return pa.RecordBatch.from_arrays(
        [*columns, pa.array([part] * len(rows), pa.int32()), pa.array(ids or [None] * len(rows), pa.binary())],
        names=[*_FIELDS, "part", "ids"])


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole ``documents`` table."""
    return pack(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
