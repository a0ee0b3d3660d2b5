"""Quality rules, collocations and vector clusters against plain versions of the same rule, on invented and odd rows."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanscope.llm import centroid_clusters, collocations, quality_rules

DOCS = "doc_id long, text string, lang string, words string, n_words long, phrase string, hash long"
#: Invented texts: prose, repeated windows, copied lines, marks, odd white space, and one long repetition.
TEXTS = [
    None, "", " \t\x0b\n", "one", "The plan of the day is to be kept in the book and it was for a friend on the road.\n" * 3,
    " ".join(f"w{k} the" for k in range(40)), " ".join(f"a{k % 11}" for k in range(60)), "b " * 9 + "c d e f g h", "x\n\n \nx\n x\ny | $$ & <b>",
    "Café \U0001f600 the same word\x0cnew\rline. " * 5, "long the " * 40_000, "THE PLAN!! OF!! " * 12,
    " ".join(f"p{k} q{k} r{k} the s{k}" for k in range(30)) + " " + " ".join(f"p{k} q{k} r{k} the s{k}" for k in range(5, 12)),
]


def _docs(spark):
    langs = ["en", None, "xx", "de"]
    rows = [(k, text, langs[k % 4] if k % 5 else "en", "other", k, "other", k) for k, text in enumerate(TEXTS)]
    return rows, spark.createDataFrame([*rows, rows[4]], DOCS)


def _measures(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    times, covered = Counter(windows), set()
    for k, window in enumerate(windows):
        if times[window] > 1:
            covered.update(range(k, k + 8))
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_a_plain_count(spark):
    rows, docs = _docs(spark)
    found = quality_rules.judge(docs).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        want = _measures(rows[r.doc_id][1])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, r.doc_id
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert r.kept == (not r.base_failed and not r.broken)


def test_thresholds_find_junk_and_keep_prose(spark):
    good = "The plan of the day is to be kept in the book, and it was read by a friend on the long road home."
    rows = [(1, good, "en"), (2, " ".join(f"{w}$$$" for w in good.split()), "en"), (3, " ".join(f"k{n}zq" for n in range(30)), "en"), (4, " ".join(f"k{n}zq" for n in range(30)), "pl")]
    found = {r.doc_id: (r.kept, r.broken) for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert found == {1: (True, []), 2: (False, ["symbols", "stop_words"]), 3: (False, ["stop_words"]), 4: (True, [])}
    assert quality_rules.judge(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert quality_rules.judge(spark.createDataFrame([(1, good)], "doc_id long, text string"), ()).first().kept


def test_rules_are_one_projection_without_python(spark):
    plan = quality_rules.judge(_docs(spark)[1])._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan


def _plain_collocations(rows: list[tuple], least: int, best: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = {p[k : k + size] for p, a in frequent.items() for size in range(2, len(p)) for k in range(len(p) - size + 1) if 100 * a >= 80 * frequent[p[k : k + size]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, at + 1, p.decode(), -a, left, right, total[lang], -score) for at, (score, a, p, left, right) in enumerate(sorted(scored)[:best])]
    return sorted(out)


@pytest.mark.parametrize("sample", [0.0, 0.4])
def test_collocations_equal_a_plain_count(spark, sample):
    """Without a sample every frequent phrase is missed at first, so the further passes must find all."""
    rng, extra = np.random.default_rng(8), []
    for k in range(40):
        words = [f"v{n}" for n in rng.zipf(1.6, 80) if n < 40]
        for at in range(0, len(words), 9):
            words[at : at + 1] = ["New", "York", "city", "hall"][: 2 + at % 3]
        extra.append((100 + k, "  ".join(words), ["en", "de", None][k % 3], "", 0, "", 0))
    rows = [*_docs(spark)[0], *extra]
    found = collocations.collocations(spark.createDataFrame(rows, DOCS), least=6, best=25, sample=sample)
    assert sorted(map(tuple, found.collect())) == _plain_collocations(rows, 6, 25)


def test_collocations_of_nothing(spark):
    assert collocations.collocations(spark.createDataFrame([], DOCS)).count() == 0
    assert collocations.collocations(spark.createDataFrame([(1, None, None, "", 0, "", 0)], DOCS)).count() == 0


def _plain_clusters(rows: list[tuple], clusters: int) -> list[tuple]:
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v, *_ in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    points = np.array([v for _, v in kept])
    order = sorted(range(len(kept)), key=lambda k: hashlib.sha256(f"1:{kept[k][0]}".encode()).hexdigest())
    centres = points[order[:clusters]].copy()
    for _ in range(3):
        own = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
        for c in set(own.tolist()):
            centres[c] = points[own == c].sum(0) // (own == c).sum()
    away = ((points[:, None] - centres) ** 2).sum(2)
    own, least = away.argmin(1), away.min(1)
    return sorted((i, int(c), int(d), int(least[own == c].sum()), int(least.sum()), hashlib.sha256(",".join(map(str, centres[c].tolist())).encode()).hexdigest()) for (i, _), c, d in zip(kept, own, least))


@pytest.mark.parametrize("clusters", [5, 400])
def test_clusters_equal_full_distances(spark, clusters):
    rng = np.random.default_rng(4)
    rows = [(k, (rng.normal(size=64) * 0.1 + (k % 7) * 0.05).tolist(), k) for k in range(300)]
    rows += [(300, None, 1), (301, [0.5] * 63, 1), (302, [None] + [0.5] * 63, 1), (303, [math.nan] + [0.5] * 63, 1), (304, [math.inf] + [0.5] * 63, 1), (305, [], 1), (306, [900.0] * 64, 1), (307, [-0.0] * 64, 1), (308, rows[3][1], 1)]
    found = centroid_clusters.cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster long"), clusters)
    assert sorted(map(tuple, found.collect())) == _plain_clusters(rows, clusters)


def test_clusters_of_nothing(spark):
    empty = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert centroid_clusters.cluster_vectors(empty).count() == 0


def test_bounds_hold_and_decide_most_rows():
    rng = np.random.default_rng(6)
    points = np.floor(rng.normal(size=(2000, 64)) * 8 + 12 * rng.integers(0, 4, (2000, 1))).astype(np.int64)
    counted = [np.unique(column, return_counts=True) for column in points.T]
    starts = [centroid_clusters.cell_starts(v.tolist(), n.tolist(), 64) for v, n in counted]
    assert all(len(s) <= 64 and s[0] == v[0] for s, (v, _) in zip(starts, counted))
    cells = centroid_clusters.Cells(starts, points.max(0).tolist())
    centres = points[:9]
    reach = sum(table[cells.of(points)[:, at]] for at, table in enumerate(cells.bounds(centres)))
    exact = centroid_clusters.distances(points, centres)
    assert (reach[:, :9] <= exact).all() and (exact <= reach[:, 9:]).all()
    ordered = np.sort(reach[:, :9], 1)
    assert (reach[:, 9:].min(1) < ordered[:, 1]).mean() > 0.5
