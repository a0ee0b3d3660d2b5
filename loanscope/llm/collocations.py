"""Collocations: word pairs and longer phrases that occur together more than their parts suggest.

Frequent phrases are mined by Toivonen's method. A sample of the documents proposes
phrases. One pass over all documents then counts every phrase whose two parts (without
its last and without its first word) were proposed: these are the proposed phrases and
their negative border. If a phrase of the border turns out frequent, phrases around it
may have been missed, so a further pass counts those, until nothing new is frequent.

Phrases are counted by 64-bit hashes; only those that prove frequent are read out as
text. Sets of phrases travel to the tasks as bit tables of fixed size. Phrases that share
a bit only cause a few needless counts and never a missing one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanscope.llm.shingles import BYTE_VALUES, mixed, span_hashes, text_groups
from loanscope.llm.storage import stored

WORD = r"[^\x20\x09.,;:!?\x0A-\x0D]+"
LONGEST = 4
SAMPLE = 0.125
#: The table of proposed phrases has 2**TABLE_BITS bits (8 MB).
TABLE_BITS = 26

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LOWER[ord("\t")] = ord(" ")

#: A task adds up this many phrases before it hands them on.
HELD = 1 << 22


class Words:
    """The words of a batch of texts: their places in one buffer and the hashes of phrases that start at each."""

    def __init__(self, langs: pa.Array, texts: pa.Array) -> None:
        # A line break after each text keeps phrases from crossing it.
        encoded = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in texts.cast(pa.binary())]
        data = _LOWER[np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)]
        ends_of_texts = np.cumsum([len(t) + 1 for t in encoded])
        blank = data == 0x20
        keep = ~blank
        keep[1:] |= ~blank[:-1]
        self.data = data[keep]
        ends_of_texts = np.cumsum(keep)[ends_of_texts - 1]
        breaks = _BREAK[self.data]
        solid = np.concatenate([[False], ~breaks & (self.data != 0x20), [False]])
        edges = np.flatnonzero(solid[1:] != solid[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.piece = np.cumsum(breaks, dtype=np.int32)[self.starts]
        names = langs.dictionary_encode()
        self.names, codes = names.dictionary, names.indices.to_numpy(zero_copy_only=False)
        self.lang = codes[np.searchsorted(ends_of_texts, self.starts, side="right")]
        seeds = np.array([BYTE_VALUES[np.frombuffer(n.encode(), np.uint8)].sum() + np.uint64(len(n)) for n in self.names.to_pylist()], dtype=np.uint64)
        self.word = mixed(span_hashes(self.data, self.starts, self.ends, BYTE_VALUES) + seeds[self.lang])

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length its number of words, hashes by first word, and which of them lie in one piece."""
        hashes, count = self.word, len(self.word)
        for size in range(1, longest + 1):
            if size > 1:
                hashes = mixed(hashes[: max(0, count - size + 1)] + np.uint64(size)) + self.word[size - 1 :]
            yield size, mixed(hashes), self.piece[: len(hashes)] == self.piece[size - 1 :]

    def texts(self, first: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words that start at the words ``first``."""
        a, b = self.starts[first], self.ends[first + size - 1]
        offsets = np.concatenate([[0], np.cumsum(b - a)])
        at = np.arange(offsets[-1]) + np.repeat(a - offsets[:-1], b - a)
        return pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(self.data[at])])


def _member(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - TABLE_BITS)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _table(spark: SparkSession, hashes: DataFrame) -> np.ndarray:
    """The bit table of a column ``hash``; its size doesn't depend on the number of rows."""
    place = F.shiftrightunsigned("hash", 64 - TABLE_BITS)
    bits = hashes.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - TABLE_BITS}) & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), dtype=np.uint64)
    table[bits["at"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return table


def _summed(batches: Iterator[pa.RecordBatch], hashes_by_size: Callable[[Words], Iterator[tuple[int, np.ndarray]]]) -> Iterator[pa.RecordBatch]:
    """The phrases of all texts, added up, as rows of ``words``, ``hash`` and ``a``."""
    held: dict[int, list[np.ndarray]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for size, parts in held.items():
            hashes, counts = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.record_batch([np.full(len(hashes), size, np.int32), hashes.view(np.int64), counts], names=["words", "hash", "a"])
        held.clear()

    for batch in text_groups(batches):
        for size, hashes in hashes_by_size(Words(batch["lang"], batch["text"])):
            held.setdefault(size, []).append(hashes)
        if sum(len(h) for parts in held.values() for h in parts) > HELD:
            yield from rows()
    yield from rows()


def counted(docs: DataFrame, longest: int, least: int, known: np.ndarray | None = None, before: np.ndarray | None = None) -> DataFrame:
    """``words``, ``hash`` and exact count ``a`` of the phrases whose parts are ``known``, where at least ``least``.

    With ``before`` only phrases are counted whose parts were not both known
    then; without it all single words are counted too. Without ``known`` all phrases are.
    """

    def phrases(words: Words) -> Iterator[tuple[int, np.ndarray]]:
        inside = was = None
        for size, hashes, whole in words.phrases(longest):
            if size > 1 and known is not None:
                whole = whole & inside[:-1] & inside[1:]
            if size > 1 and before is not None:
                whole = whole & ~(was[:-1] & was[1:])
            if size > 1 or before is None:
                yield size, hashes[whole]
            inside = None if known is None else _member(known, hashes)
            was = None if before is None else _member(before, hashes)

    sums = docs.mapInArrow(lambda batches: _summed(batches, phrases), "words int, hash long, a long")
    return sums.groupBy("words", "hash").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def _unknown(found: DataFrame, known: np.ndarray) -> DataFrame:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~_member(known, batch["hash"].to_numpy().view(np.uint64))))

    return found.select("hash").mapInArrow(keep, "hash long")


def drawn(docs: DataFrame, sample: float) -> DataFrame:
    return docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < round(sample * (1 << 20)))


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = LONGEST, sample: float = SAMPLE) -> DataFrame:
    """``words``, ``hash`` and exact count ``a`` of all phrases of up to ``longest`` words found ``least`` times or more.

    ``docs`` has ``lang`` and ``text``. ``sample`` is the share of rows that
    propose phrases; it changes the work but never the result.
    """
    spark = docs.sparkSession
    known = _table(spark, counted(drawn(docs, sample), longest - 1, max(2, round(least * sample / 2))))
    found = [stored(counted(docs, longest, least, known), "phrases")]
    while True:
        missed = stored(_unknown(found[-1].where(F.col("words") < longest), known), "missed")
        if missed.isEmpty():
            break
        before, known = known, known | _table(spark, missed)
        found.append(stored(counted(docs, longest, least, known, before), "phrases"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def phrase_texts(docs: DataFrame, wanted: DataFrame, longest: int = LONGEST) -> DataFrame:
    """``hash``, ``lang`` and ``phrase`` of those ``wanted`` phrases of two words or more that ``docs`` holds."""
    table = _table(docs.sparkSession, wanted)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, dtype=np.uint64)
        for batch in text_groups(batches):
            words = Words(batch["lang"], batch["text"])
            for size, hashes, whole in words.phrases(longest):
                if size > 1:
                    first = np.flatnonzero(whole & _member(table, hashes))
                    found, at = np.unique(hashes[first], return_index=True)
                    new = ~np.isin(found, seen, assume_unique=True)
                    first = first[at[new]]
                    seen = np.union1d(seen, found[new]) if len(seen) < HELD else found[new]
                    yield pa.record_batch([found[new].view(np.int64), words.names.take(pa.array(words.lang[first])), words.texts(first, size)], names=["hash", "lang", "phrase"])

    texts = docs.mapInArrow(read, "hash long, lang string, phrase string")
    texts = texts.groupBy("hash").agg(F.min(F.struct("lang", "phrase")).alias("text")).select("hash", "text.lang", "text.phrase")
    return texts.join(wanted, "hash", "left_semi")


def _parts(phrases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For each phrase the hashes ``left`` and ``right`` of each cut ``k``, and those of the shorter phrases ``inside`` it."""

    def places(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[np.ndarray]]]:
        words = Words(batch["lang"], batch["phrase"])
        hashes = [h for _, h, _ in words.phrases(LONGEST - 1)]
        count = batch["words"].to_numpy()
        first = np.cumsum(count) - count
        for size in range(2, LONGEST + 1):
            rows = np.flatnonzero(count == size)
            yield size, rows, first[rows], hashes

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, rows, first, hashes in places(batch):
                for k in range(1, size):
                    yield pa.record_batch([batch["hash"].take(pa.array(rows)), np.full(len(rows), k, np.int32), hashes[k - 1][first].view(np.int64), hashes[size - k - 1][first + k].view(np.int64)], names=["hash", "k", "left", "right"])

    def inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, rows, first, hashes in places(batch):
                for part in range(2, size):
                    for k in range(size - part + 1):
                        yield pa.record_batch([hashes[part - 1][first + k].view(np.int64), batch["a"].take(pa.array(rows))], names=["hash", "longer"])

    return phrases.mapInArrow(cut, "hash long, k int, left long, right long"), phrases.mapInArrow(inside, "hash long, longer long")


def collocations(docs: DataFrame, least: int = 30, best: int = 2000, sample: float = SAMPLE) -> DataFrame:
    """The ``best`` phrases of two to four words of each language, by how much they belong together.

    ``docs`` has ``text`` and ``lang``; a null language is ``und``, a null text
    is empty, repeated rows count each time and other columns are ignored. A-Z
    are lower-cased, and phrases don't cross the marks .,;:!? or line breaks.
    A phrase found ``a`` times whose parts before and after a cut are found
    ``l`` and ``r`` times scores 2,000,000 * a / (l + r), rounded down, at its
    weakest cut. Phrases that stand in a longer one in 80 percent of their
    places are left out. Ties in score go to the larger ``a``, then the phrase
    in byte order. ``n`` is the language's number of words.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    counts = frequent_phrases(docs, least, LONGEST, sample)
    longer = counts.where("words > 1").select("hash")
    # Most frequent phrases stand in the sample too, so the pass over all rows reads few texts.
    texts = stored(phrase_texts(drawn(docs, sample), longer), "texts")
    texts = texts.unionByName(stored(phrase_texts(docs, longer.join(texts, "hash", "left_anti")), "texts"))
    phrases = stored(texts.join(counts, "hash"), "phrases")
    cuts, inside = _parts(phrases)
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select(F.col("hash").alias(side), F.col("a").alias(count)), side)
    exact = lambda column: F.col(column).cast("decimal(20,0)")
    scored = phrases.join(cuts, "hash").withColumn("score", F.expr("cast(2000000 as decimal(38,0)) * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))"))
    weakest = scored.groupBy("hash", "lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    around = inside.groupBy("hash").agg(F.max("longer").alias("longer"))
    alone = weakest.join(around, "hash", "left").where(F.col("longer").isNull() | (100 * exact("longer") < 80 * exact("a")))
    flat = alone.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each of 64 shares first, so that no task ranks a whole language.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    short = flat.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= best)
    ranked = short.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    totals = docs.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(WORD))).alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in ``documents``."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
