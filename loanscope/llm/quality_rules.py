"""Quality rules for texts: a table of thresholds that becomes one projection.

Every measure is a built-in Spark expression over the whole text, so a scan and
a projection decide about each document, without a shuffle. ``THRESHOLDS`` names
the ratios that a good text keeps to; callers can pass their own table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8

#: Words that good prose of a language can't do without.
STOP_WORDS = {
    "en": "the be is to of and that have with in a it for was as on are this by",
    "de": "der die das und in zu den mit von ist nicht ein eine auf dem des sich es im",
    "fr": "le la les de des et en un une que qui dans est du pour par au il sur ne",
    "es": "el la los las de que y en un una se del por con para es al su no lo",
}


@dataclass(frozen=True)
class Threshold:
    """A ratio of two measures, and the range in which a good text has it."""

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


THRESHOLDS = (
    Threshold("word_length", "word_chars", "n_words", least=2.0, most=15.0),
    Threshold("symbols", "n_symbols", "n_words", most=0.1),
    Threshold("exclamations", "n_exclamations", "n_words", most=0.25),
    Threshold("stop_words", "n_stop_words", "n_words", least=0.04),
    Threshold("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
    Threshold("cut_lines", "n_cut_lines", "n_lines", most=0.5),
)


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _occurrences(text: Column, pattern: str) -> Column:
    return F.size(F.split(text, pattern, -1)) - 1


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words stand in a window of ``window`` words that the array holds twice or more."""

    def covered(starts: Column) -> Column:
        grow = lambda done, at: F.struct((done["n"] + at + window - F.greatest(at, done["end"])).alias("n"), (at + window).alias("end"))
        none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(F.array_sort(F.array_distinct(starts)), none, grow, lambda done: done["n"])

    def repeats(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
        equal = lambda rows: F.zip_with(
            F.slice(rows, 1, F.size(rows) - 1), F.slice(rows, 2, F.size(rows) - 1),
            lambda a, b: F.when(a["h"] == b["h"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_with(ordered, lambda rows: covered(F.flatten(equal(rows)))))

    windows = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - window), lambda at: F.xxhash64(*(w[at + k] for k in range(window))))
    return F.when(F.size(words) <= window, 0).otherwise(_with(words, lambda w: _with(windows(w), repeats)))


def _stop_words(words: Column, lang: Column) -> Column:
    """How many words are stop words of the text's language; null for a language without a list."""
    count = lambda known: F.size(F.filter(words, lambda word: word.isin([*known.split(), *known.title().split()])))
    return F.coalesce(*(F.when(lang == code, count(known)) for code, known in STOP_WORDS.items()))


def _verdict(rule: Threshold) -> Column:
    """The rule's name if the text breaks it; an undefined ratio breaks nothing."""
    ratio = F.col(rule.measure).cast("double")
    if rule.per:
        ratio = F.try_divide(ratio, F.col(rule.per).cast("double"))
    broken = [ratio < rule.least] * (rule.least is not None) + [ratio > rule.most] * (rule.most is not None)
    return F.when(broken[0] if len(broken) == 1 else broken[0] | broken[1], rule.name)


def judge(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``, and ``lang`` if there is one) with its measures and verdict.

    ``base_failed`` marks texts of fewer than 20 words or with more than 30
    percent of their words in repeated windows of eight; ``broken`` lists the
    thresholds that a text doesn't keep to, and ``kept`` is true for texts
    without any fault. A null text counts as one without words and fails. A
    language that is null or has no stop words here isn't judged by them.
    Repeated rows are each judged, and other columns of ``docs`` are ignored.
    """
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    read = docs.select("doc_id", lang.alias("lang"), F.coalesce(F.col("text"), F.lit("")).alias("text")).select(
        "*", F.array_remove(F.split("text", SPACE), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.trim(line, F.lit(SPACES)) != "").alias("lines"))
    measured = read.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _occurrences(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.filter("lines", lambda line: line.endswith("...") | line.endswith("…"))).cast("long").alias("n_cut_lines"),
        _occurrences(F.col("text"), "!").cast("long").alias("n_exclamations"),
        _stop_words(F.col("words"), F.col("lang")).cast("long").alias("n_stop_words"))
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    broken = F.array_compact(F.array(*map(_verdict, thresholds))) if thresholds else F.array().cast("array<string>")
    judged = measured.select("*", base.alias("base_failed"), broken.alias("broken"))
    return judged.select("*", (~F.col("base_failed") & (F.size("broken") == 0)).alias("kept"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures and verdict of every text of ``documents``."""
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet"))
