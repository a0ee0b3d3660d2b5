"""Removal of boilerplate lines that stand on many sites, and of long passages that stand on two.

Every distinct line gets a HyperLogLog sketch of the sites that carry it; the
sketches merge by aggregation, so a line found everywhere costs one small row
per task. Lines whose estimate lies near the threshold are counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SITES = 10
#: Short lines recur by chance; one of this many words is a copy wherever it stands again.
LONG_WORDS, LONG_SITES = 50, 2
#: 2**8 registers stray by 6.5 percent; three times that is counted exactly.
SKETCH_BITS, MARGIN = 8, 0.2


def widespread_lines(lines: DataFrame, sites: int = SITES, long_sites: int = LONG_SITES) -> DataFrame:
    """``line`` and ``first_doc``, its smallest document, for each line hash on at least ``sites`` sites.

    ``lines`` has ``line``, ``long``, ``site`` and ``doc_id``; a null site counts
    as none. Long lines need ``long_sites`` only.
    """
    least = F.when(F.col("long"), long_sites).otherwise(sites)
    spread = lines.groupBy("line", "long").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"), F.min("doc_id").alias("first_doc"))
    spread = spread.where(F.col("sites") >= (1 - MARGIN) * least)
    near = spread.where(F.col("sites") <= (1 + MARGIN) * least).select("line", "long", "first_doc")
    counted = (lines.join(near, ["line", "long"]).select("line", "long", "site", "first_doc").distinct()
               .groupBy("line", "long", "first_doc").agg(F.count("site").alias("exact")).where(F.col("exact") >= least))
    return spread.where(F.col("sites") > (1 + MARGIN) * least).select("line", "first_doc").union(counted.select("line", "first_doc"))


def remove_boilerplate(docs: DataFrame, sites: int = SITES, site: str = "source") -> DataFrame:
    """``docs`` with such lines cut out of ``text``, and ``removed_lines``, their number.

    A line goes when it stands on ``sites`` sites, or on two if it has 50 words or more.
    The document with the smallest ``doc_id`` keeps the line, so no content is
    lost. Lines count as equal without regard to letter case and outer white
    space; blank lines stay. Null texts, rows without a ``doc_id`` and all other
    columns pass through unchanged. ``n_chars``, if there is one, follows the text.
    """
    row = F.xxhash64("text")
    free = "_" * (1 + max(map(len, docs.columns)))  # begins no name of ``docs``
    cut = docs.where("doc_id is not null").select("doc_id", row.alias("row"), F.col(site).alias("site"), F.posexplode(F.split("text", "\n")).alias("at", "content"))
    # So many words have at least as many characters and the spaces between them.
    long = (F.length("content") >= 2 * LONG_WORDS - 1) & (F.size(F.split("content", r"\s+")) >= LONG_WORDS)
    lines = cut.withColumn("content", F.trim(F.lower("content"))).where("content <> ''").select("doc_id", "row", "site", "at", F.xxhash64("content").alias("line"), long.alias("long"))
    removed = (lines.join(widespread_lines(lines, sites), "line").where("doc_id <> first_doc")
               .groupBy(F.col("doc_id").alias(free + "doc"), F.col("row").alias(free + "row")).agg(F.collect_set("at").alias(free + "cut")))
    joined = docs.join(removed, (F.col("doc_id") == F.col(free + "doc")) & (row == F.col(free + "row")), "left").drop(free + "doc", free + "row")

    names = docs.columns

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, gone = batch["text"].to_pylist(), batch[free + "cut"].to_pylist()
            for k, cut in enumerate(gone):
                if cut:
                    drop = set(cut)
                    texts[k] = "\n".join(line for at, line in enumerate(texts[k].split("\n")) if at not in drop)
            new = {"text": pa.array(texts, pa.string()), "removed_lines": pa.array([len(cut or ()) for cut in gone], pa.int64())}
            if "n_chars" in names:
                new["n_chars"] = pa.array([old if not cut else len(text) for old, cut, text in zip(batch["n_chars"].to_pylist(), gone, texts)], pa.int64())
            fields = [name for name in names if name != "removed_lines"] + ["removed_lines"]
            yield pa.RecordBatch.from_arrays([new[f] if f in new else batch[f] for f in fields], names=fields)

    schema = docs.drop("removed_lines").withColumn("text", F.col("text").cast("string")).withColumn("removed_lines", F.lit(0).cast("long"))
    if "n_chars" in names:
        schema = schema.withColumn("n_chars", F.col("n_chars").cast("long"))
    return joined.mapInArrow(shorten, schema.schema)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table without its boilerplate lines."""
    return remove_boilerplate(spark.read.parquet(f"{data_dir}/documents.parquet"))
