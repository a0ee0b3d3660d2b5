"""Documents that contain passages of a benchmark, found with spaced-seed hashes.

Fixed masks pick some words of every window of 8 and ignore the others, so a
passage is found even where single words were replaced. Windows of documents and
of benchmark items with an equal hash are joined; around each hit the item is then
aligned with the document, which may have words more or less, and counts when
enough of it or a long enough passage agrees. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words of a window that each mask looks at.
MASKS = ((0, 1, 2, 5, 7), (0, 2, 3, 4, 7), (0, 1, 4, 6, 7))
SPAN = 8
#: A fixed table of 64-bit words tells which hashes the benchmark has, before any row is shuffled.
FILTER_WORDS = 1 << 14
#: Words by which the document's text may shift against the item on either side of a hit.
SHIFT = 3
#: A quoted passage proves a leak from this many words on.
PASSAGE = 13


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _seeds(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per window of ``words``, with the hash under each mask."""
    at = F.explode(F.sequence(F.lit(0), F.size("words") - SPAN)).alias("at")
    windows = rows.where(F.size("words") >= SPAN).select(*keys, "words", at)
    return windows.select(*keys, "at", *(
        F.xxhash64(F.lit(m), *(F.get("words", F.col("at") + k) for k in mask)).alias(f"seed{m}") for m, mask in enumerate(MASKS)))


def _bit(seed: str) -> tuple[Column, Column]:
    return F.pmod(F.shiftright(seed, 6), F.lit(FILTER_WORDS)).cast("int"), F.col(seed).bitwiseAND(63).cast("int")


def _aligned(part: Column, item: Column) -> Column:
    """``n_same`` and ``passage`` of the best alignments of ``item`` with ``part``, the words around it in a document.

    ``n_same`` counts the words of the whole item that agree, less one for each
    inserted or missing word. ``passage`` is the same for the best part of the
    item, where each replaced word takes one off too.
    """
    def step(scores: Column, k: Column, replaced: int, least: int | None) -> Column:
        # One score per shift; the neighbours lead here by an inserted or a missing word.
        def best(score: Column, shift: Column) -> Column:
            ways = [score, F.get(scores, shift - 1) - 1, F.get(scores, shift + 1) - 1, *([] if least is None else [F.lit(least)])]
            return F.greatest(*ways) + F.when(F.get(part, k + shift) == F.get(item, k), 1).otherwise(-replaced)

        return F.transform(scores, best)

    none = F.array_repeat(F.lit(0), 2 * SHIFT + 1)
    return F.aggregate(
        F.sequence(F.lit(0), F.size(item) - 1), F.struct(none.alias("whole"), none.alias("run"), F.lit(0).alias("top")),
        lambda a, k: F.struct(step(a["whole"], k, 0, None).alias("whole"), step(a["run"], k, 1, 0).alias("run"), F.greatest(a["top"], F.array_max(a["run"])).alias("top")),
        lambda a: F.struct(F.array_max(a["whole"]).alias("n_same"), F.greatest(a["top"], F.array_max(a["run"])).alias("passage")))


def contaminated(docs: DataFrame, benchmark: DataFrame, share: float = 0.6, passage: int = PASSAGE) -> DataFrame:
    """One row per document and benchmark item that it contains or quotes.

    ``share`` is the part of the item's words that must stand in the document
    in the item's order. A part of the item is enough when it has ``passage``
    words more than were replaced, inserted or left out in it. ``start`` is the
    word at which the item begins or would begin there; it is negative when the
    document starts inside the item.
    Letter case and punctuation don't matter. Null or empty texts match
    nothing, nor do items of fewer than 8 words, which prove no leak. Repeated
    rows give one row, and other columns are ignored.
    """
    docs = docs.selectExpr("doc_id", "text doc_text")
    items = benchmark.select("item_id", _words("text").alias("words")).where(F.size("words") >= SPAN).distinct()
    known = _seeds(items, "item_id").select("item_id", F.col("at").alias("item_at"), F.explode(F.array(*(f"seed{m}" for m in range(len(MASKS))))).alias("seed"))
    word, bit = _bit("seed")
    bits = known.select(word.alias("word"), F.expr("shiftleft(1L, cast(seed & 63 as int))").alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    table = (docs.sparkSession.range(FILTER_WORDS).join(bits, F.col("id") == F.col("word"), "left")
             .agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("t")).select("t.bits"))

    windows = _seeds(docs.select("doc_id", _words("doc_text").alias("words")), "doc_id").withColumn("table", table.scalar())
    seeds = []
    for m in range(len(MASKS)):
        word, bit = _bit(f"seed{m}")
        seeds.append(F.when(F.getbit(F.get("table", word), bit) == 1, F.col(f"seed{m}")))
    hits = (windows.select("doc_id", "at", *(s.alias(f"s{m}") for m, s in enumerate(seeds)))
            .where(F.coalesce(*(f"s{m}" for m in range(len(MASKS)))).isNotNull())
            .select("doc_id", "at", F.explode(F.array(*(f"s{m}" for m in range(len(MASKS))))).alias("seed")).where("seed is not null")
            .join(known, "seed").select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("start")).distinct())

    # Only the words around a hit go on; before the document's first word there are none.
    first = F.col("start") - SHIFT
    around = F.concat(F.array_repeat(F.lit(None).cast("string"), F.greatest(-first, F.lit(0))),
                      F.slice(_words("doc_text"), F.greatest(first, F.lit(0)) + 1, F.greatest(F.size("item") + 2 * SHIFT + F.least(first, F.lit(0)), F.lit(0))))
    placed = hits.join(docs, "doc_id").join(items.withColumnRenamed("words", "item"), "item_id")
    # The outer function holds the cut words, so the text is split once for each hit.
    scored = F.transform(F.array(around), lambda part: F.struct(
        _aligned(part, F.col("item")).alias("found"), F.size(F.filter(F.sequence(F.lit(0), F.size("item") - 1), lambda k: F.get(part, k + SHIFT) == F.get("item", k))).alias("unshifted")))
    return (placed.select("doc_id", "item_id", "start", F.size("item").alias("n_words"), F.inline(scored))
            .select("*", "found.*").where((F.col("n_same") >= share * F.col("n_words")) | (F.col("passage") >= passage))
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("n_same", "unshifted", (-F.col("start")).alias("back"), "n_words")).alias("best"))
            .selectExpr("doc_id", "item_id", "-best.back start", "best.n_same", "best.n_words"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the ``documents`` table that contains an item of ``benchmark``."""
    return contaminated(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
