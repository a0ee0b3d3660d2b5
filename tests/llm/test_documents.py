"""Corpus operators against plain versions of the same rule, on small rows and on odd ones."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from loanscope.llm import decontamination, line_dedup, near_duplicates, packing, quality, token_files
from loanscope.llm.storage import shared_folder

DOCS = "doc_id long, text string, source string, n_chars long, component string"


def words(rng: np.random.Generator, count: int) -> list[str]:
    return [f"w{k}" for k in rng.integers(0, 3000, count)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented texts: originals, copies with a few changed words, and odd cases."""
    rng, out = np.random.default_rng(3), []
    for base in range(12):
        text = words(rng, 60 + 20 * base)
        for copy in range(5):
            changed = list(text)
            for at in rng.integers(0, len(text), copy * (1 + base % 4)):
                changed[at] = "changed"
            out.append(" ".join(changed))
    out += [None, "", " \t\n", "one two", "ONE  two", "one two three", "a b c", "long " * 30_000, out[0], out[0].upper()]
    return [(k, text, f"site{k % 4}", len(text or ""), "other") for k, text in enumerate(out)]


def linked(rows: list[tuple], percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc, text, *_ in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    root = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {doc: low if r == high else r for doc, r in root.items()}
    return {doc: (len(sets[doc]), root[doc]) for doc in sets}


@pytest.mark.parametrize("leaf", [3, 800])
def test_near_duplicates_equal_all_pairs(spark, rows, leaf):
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS), 0.85, leaf=leaf).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == linked(rows, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found) and len(found) == len(rows)


@pytest.mark.parametrize("similarity", [0.8, 0.85, 0.95, 1.0])
def test_nearly_all_pairs_at_the_threshold_share_a_whole_path(similarity):
    pairs, trees = 20_000, near_duplicates.trees_for(similarity)
    same = np.random.default_rng(6).random((pairs, trees, near_duplicates.DEPTH)) < similarity
    assert same.all(axis=2).any(axis=1).mean() > 0.998


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (near_duplicates.near_duplicates(none), line_dedup.remove_boilerplate(none), decontamination.contaminated(none, items), packing.pack(spark, none)):
        assert result.collect() == []


def test_token_files_and_packing_hold_every_id(spark, rows):
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    path, folder = shared_folder(spark, "token-test"), os.environ["TOKENIZER_DIR"]
    token_files.write_token_files(spark, docs, path)
    model, start = Tokenizer.from_file(f"{folder}/word_bpe_49k.json"), 0
    for row, (doc, text, *_) in zip(token_files.read_token_files(spark, path).orderBy("doc_id").collect(), rows, strict=True):
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (doc, start, len(ids), zlib.crc32(ids))
        start += len(ids)

    model, pieces, used = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), {}, {}
    for p in packing.pack(spark, docs).collect():
        pieces.setdefault(p.doc_id, []).append(p)
        used.setdefault(p.sequence_id, []).append(p)
    for doc, text, *_ in rows:
        ids, at = np.array([*model.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for p in sorted(pieces[doc], key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + p.length]))
            at += p.length
        assert at == len(ids)
    for parts in used.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0, *(p.length for p in parts[:-1])]).tolist()
        size = sum(p.length for p in parts)
        assert size == 2048 or size & (size - 1) == 0


def test_boundaries_select_every_value():
    rng = np.random.default_rng(4)
    for steps in ([1], [5] * 70, rng.integers(0, 9, 500), rng.integers(0, 100_000, 300), [0, 0, 2**40]):
        values = np.cumsum(steps)
        ends = token_files.Boundaries.of(values)
        assert ends.all().tolist() == values.tolist() == [ends.select(k) for k in range(len(values))]


def test_boilerplate_goes_from_all_but_the_first_document(spark):
    lines = {k: f"own line {k}\nSubscribe now \n\nseen on two" if k < 2 else f"own line {k}\n subscribe NOW" for k in range(12)}
    rows = [(k, text, f"site{k}", len(text), "x") for k, text in lines.items()] + [(50, None, "site1", None, "x"), (None, "subscribe now", None, 13, None)]
    got = {r.doc_id: r for r in line_dedup.remove_boilerplate(spark.createDataFrame(rows + rows[3:4], DOCS)).collect()}
    assert got[0].text == lines[0] and got[1].text == "own line 1\n\nseen on two" and got[5].text == "own line 5"
    assert (got[5].removed_lines, got[5].n_chars, got[5].component) == (1, 10, "x")
    assert got[50].text is None and got[None].text == "subscribe now"


def test_long_passages_go_from_two_sites_on(spark):
    rng = np.random.default_rng(5)
    long, short, local = (" ".join(words(rng, n)) for n in (50, 49, 60))
    rows = [(k, f"own {k}\n{long}\n{short}\n{local if k < 2 else k}", f"site{k // 2}") for k in range(4)]
    got = {r.doc_id: r for r in line_dedup.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[0].text == rows[0][1] and [got[k].removed_lines for k in range(4)] == [0, 1, 1, 1]
    assert got[1].text == f"own 1\n{short}\n{local}", "a passage on one site only stays"


def test_benchmark_items_are_found_with_replaced_words(spark):
    rng = np.random.default_rng(8)
    item, other = words(rng, 30), words(rng, 40)
    near = [w if k % 9 else "new" for k, w in enumerate(item)]
    texts = [" ".join([*words(rng, 50), *item, *words(rng, 9)]), "! ".join([*words(rng, 5), *near]).upper(), " ".join(words(rng, 400)), " ".join(item[:9]), None, ""]
    docs = spark.createDataFrame([(k, t, "s", 0, "c") for k, t in enumerate(texts)], DOCS)
    items = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item)), (2, " ".join(other)), (3, None), (4, "too short")], "item_id long, text string")
    found = decontamination.contaminated(docs, items).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_id, r.start, r.n_same) for r in found] == [(0, 1, 50, 30), (1, 1, 5, 26)]


def test_benchmark_items_are_found_in_part_and_shifted(spark):
    rng = np.random.default_rng(9)
    item, short, before = words(rng, 40), words(rng, 18), words(rng, 25)
    texts = [[*before, *item[10:30], *before], [*before, *short[:9], "new", *short[9:]], [*short[:9], *short[10:], *before], [*before, *item[5:15], "new", *item[15:25]],
             item[20:], [*before, *item[:10], *before]]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short))], "item_id long, text string")
    found = decontamination.contaminated(docs, items).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(0, 1), (1, 2), (2, 2), (3, 1), (4, 1)]
    assert [r.start for r in found[:2]] == [15, 25] and found[4].start == -20


def test_quality_is_learned_and_calibrated(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    model = quality.train_quality(docs, labels.where(~quality.held_out()))
    scored = quality.score_quality(docs, model).join(labels.where(quality.held_out()), "doc_id").where("quality is not null").toPandas()
    assert (scored["predicted"] == scored["quality"]).mean() > 0.9
    odd = quality.score_quality(spark.createDataFrame([(1, None), (2, ""), (None, "word")], "doc_id long, text string"), model).collect()
    assert len(odd) == 3 and all(0 <= r.score <= 1 for r in odd)


def test_quality_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "good text"), (2, None)], "doc_id long, text string")
    for labels, score in (([], 1.0), ([(1, 1)], 1.0), ([(1, 0)], 0.0)):
        model = quality.train_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert [round(r.score, 6) for r in quality.score_quality(docs, model).collect()] == [score, score]
    assert quality.score_quality(docs.limit(0), quality.train_quality(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int"))).count() == 0


def test_boilerplate_goes_beside_any_other_columns(spark):
    rows = [(k, f"own {k}\ncopied line", f"site{k}", k, k, k) for k in range(12)]
    found = line_dedup.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string, _doc int, _row int, _cut int")).collect()
    assert {r.doc_id: r.text for r in found} == {k: f"own {k}" if k else "own 0\ncopied line" for k in range(12)}
    assert all(r._doc == r._row == r._cut == r.doc_id for r in found)
