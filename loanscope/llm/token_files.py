"""Token ids of a corpus in compact binary files.

A file holds the ids of a run of documents as one array and the documents'
boundaries in Elias-Fano form: the low bits of each boundary lie side by side,
the high bits are a bit vector in which the k-th set bit belongs to boundary k.
Positions of every 64th set bit make the search for a boundary short, so any
document can be cut out without a table of 64-bit offsets.

Layout, little-endian: ``TIDS``, then u32 id width in bytes, run and part (the
files' order), u64 documents, ids, low bits per boundary and bytes of the high
part; then i64 document ids, low bits, high bits, u32 samples, the ids and one
zero byte.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.shingles import text_groups
from loanscope.llm.storage import shared_folder, stored
from loanscope.llm.word_cache import word_cache

END_ID = 2
#: A file ends after the document with which its ids reach this many bytes.
FILE_BYTES = 8 << 20
SAMPLE = 64
HEAD = struct.Struct("<4sIIIQQQQ")


class Boundaries:
    """A rising sequence of integers from 0 to ``top`` in Elias-Fano form."""

    def __init__(self, count: int, low_width: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.count, self.low_width, self.low, self.high, self.samples = count, low_width, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> Boundaries:
        values = np.asarray(values, dtype=np.uint64)
        count, top = len(values), int(values[-1]) if len(values) else 0
        width = max(0, (top // count).bit_length() - 1) if count else 0
        bits = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
        high = np.zeros(int(ones[-1]) + 1 if count else 0, dtype=np.uint8)
        high[ones] = 1
        return cls(count, width, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"), ones[::SAMPLE].astype("<u4"))

    def select(self, k: int) -> int:
        """Value ``k``, from a sample and the few bytes behind it."""
        at = int(self.samples[k // SAMPLE])
        left, byte = k % SAMPLE, at // 8
        here = int(self.high[byte]) >> (at % 8) << (at % 8)
        while here.bit_count() <= left:
            left -= here.bit_count()
            byte += 1
            here = int(self.high[byte])
        for _ in range(left):
            here &= here - 1
        one = 8 * byte + (here & -here).bit_length() - 1
        low = 0
        for j in range(self.low_width):
            bit = k * self.low_width + j
            low |= (int(self.low[bit // 8]) >> (bit % 8) & 1) << j
        return (one - k) << self.low_width | low

    def all(self) -> np.ndarray:
        """Every value at once."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count]
        bits = np.unpackbits(self.low, count=self.count * self.low_width, bitorder="little")
        weights = np.int64(1) << np.arange(self.low_width, dtype=np.int64)
        return ((ones - np.arange(self.count)) << self.low_width) + bits.reshape(self.count, self.low_width) @ weights


class TokenFile:
    """Reads one file from its bytes."""

    def __init__(self, data: bytes):
        magic, width, self.run, self.part, docs, ids, low_width, high = HEAD.unpack_from(data)
        if magic != b"TIDS" or width not in (2, 4):
            raise ValueError("not a token file")
        at, parts = HEAD.size, []
        for kind, size in (("<i8", docs), ("u1", (docs * low_width + 7) // 8), ("u1", high), ("<u4", -(-docs // SAMPLE)), (f"<u{width}", ids)):
            parts.append(np.frombuffer(data, kind, size, at))
            at += parts[-1].nbytes
        if len(data) != at + 1:
            raise ValueError("token file is cut short")
        self.doc_ids, low, high_bits, samples, self.ids = parts
        self.ends = Boundaries(docs, low_width, low, high_bits, samples)

    def document(self, k: int) -> np.ndarray:
        return self.ids[self.ends.select(k - 1) if k else 0 : self.ends.select(k)]


def file_bytes(doc_ids: list[int], lengths: list[int], ids: np.ndarray, run: int, part: int) -> bytes:
    """The file for these documents, whose ids follow each other in ``ids``."""
    ends = Boundaries.of(np.cumsum(lengths, dtype=np.uint64))
    head = HEAD.pack(b"TIDS", ids.itemsize, run, part, len(doc_ids), len(ids), ends.low_width, len(ends.high))
    return b"".join([head, np.array(doc_ids, "<i8").tobytes(), ends.low.tobytes(), ends.high.tobytes(), ends.samples.tobytes(), ids.tobytes(), b"\0"])


def write_token_files(spark: SparkSession, docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Write the ids of all ``docs`` (``doc_id``, ``text``) in ascending ``doc_id`` order.

    A null text is empty, so only its end id is written; rows without a
    ``doc_id`` have no place in the order and raise an error. Repeated ids
    follow each other. Other columns are ignored; no rows give no files.
    """
    model = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = END_ID.to_bytes(4, "little")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_cache(model)
        width = "<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        run, part, names, arrays, size = TaskContext.get().partitionId(), 0, [], [], 0

        def file() -> pa.RecordBatch:
            data = file_bytes(names, [len(a) for a in arrays], np.concatenate(arrays), run, part)
            return pa.RecordBatch.from_arrays([pa.array([data[:-1]], pa.binary())], names=["data"])

        for batch in text_groups(batches):
            for doc, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
                if doc is None:
                    raise ValueError("a document has no doc_id")
                arrays.append(np.frombuffer(ids + end, "<u4").astype(width))
                names.append(doc)
                size += arrays[-1].nbytes
                if size >= FILE_BYTES:
                    yield file()
                    part, names, arrays, size = part + 1, [], [], 0
        if names:
            yield file()

    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange(F.col("doc_id")).sortWithinPartitions("doc_id"))
    files = ordered.mapInArrow(encoded, "data binary").select(F.col("data").cast("string"))
    # One row is one file; the writer ends it with the separator, the zero byte of the layout.
    files.write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: where its ids start in the corpus, how many they are, and their checksum."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["content"]:
                file = TokenFile(data.as_buffer())
                ends = file.ends.all()
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                wide = file.ids.astype("<u4")
                sums = [zlib.crc32(wide[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                same = [pa.array(np.full(len(ends), k, np.int64)) for k in (file.run, file.part)]
                yield pa.RecordBatch.from_arrays([*same, pa.array(file.doc_ids), pa.array(starts), pa.array(ends - starts), pa.array(sums, pa.int64())], names=["run", "part", "doc_id", "start", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").load(path).select("content")
    docs = stored(files.mapInArrow(decoded, "run long, part long, doc_id long, start long, n_tokens long, ids_crc32 long"), "token-documents")
    # One small row per file: how many ids lie in the files before it.
    before = docs.groupBy("run", "part").agg(F.sum("n_tokens").alias("n")).selectExpr(
        "run", "part", "coalesce(sum(n) over (order by run, part rows between unbounded preceding and 1 preceding), 0) before")
    return docs.join(before, ["run", "part"]).selectExpr("doc_id", "start + before start", "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole ``documents`` table as token files and list the documents from them."""
    path = shared_folder(spark, "token-files")
    write_token_files(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return read_token_files(spark, path)
