"""Model and segment jobs over a whole extract: the laws that their results keep."""

from __future__ import annotations

import math

import numpy as np
import pytest

from loanscope.operators.features import FEATURE_COLUMNS
from loanscope.plans import learning, modelling, preparation, segmentation


def test_standardized_features_have_mean_zero_and_unit_deviation(spark, sf001):
    rows = learning.standardize(spark, sf001).toPandas()
    train = preparation.training_table(spark, sf001).toPandas().set_index("loan_id")
    assert sorted(rows["loan_id"]) == sorted(train.index)
    scaled = np.array([[np.nan if x is None else x for x in row] for row in rows["features"]], dtype=float)
    for k, c in enumerate(FEATURE_COLUMNS):
        raw = train.loc[rows["loan_id"], c].astype(float).to_numpy()
        spread = np.nanstd(raw)
        want = (raw - np.nanmean(raw)) / spread if spread > 1e-12 else np.where(np.isnan(raw), np.nan, 0.0)
        assert np.allclose(scaled[:, k], want, atol=1e-8, equal_nan=True), c


def test_scored_loans_are_all_unlabelled_loans(spark, sf001):
    found = modelling.score_loans(spark, sf001).collect()
    wanted = {r.loan_id for r in preparation.scoring_table(spark, sf001).select("loan_id").collect()}
    assert {r.Id for r in found} == wanted and len(found) == len(wanted)
    assert all(0 <= r.Predicted <= 1 for r in found) and len({r.Predicted for r in found}) > 1


def test_forward_selection_takes_one_feature_and_stops_at_small_gains(spark, sf001):
    steps = modelling.forward_selection(spark, sf001).orderBy("step").collect()
    assert [s.step for s in steps] == list(range(1, len(steps) + 1)) and steps
    assert len({s.feature for s in steps}) == len(steps) and {s.feature for s in steps} <= set(FEATURE_COLUMNS)
    assert all(s.gain >= 0.07 for s in steps[1:])


def test_holdout_cells_add_up(spark, sf001):
    found = {r.metric: r.value for r in modelling.holdout_evaluation(spark, sf001).collect()}
    size = sum(found[c] for c in ("tn", "fp", "fn", "tp"))
    rest = preparation.training_table(spark, sf001).count()
    assert size == math.ceil(0.3 * (rest - sum(round(0.3 * n) for n in _classes(spark, sf001))))
    assert math.isclose(found["accuracy"], (found["tn"] + found["tp"]) / size)
    assert all(0 <= v <= 1 for k, v in found.items() if k not in ("tn", "fp", "fn", "tp"))


def _classes(spark, folder):
    return [r["count"] for r in preparation.training_table(spark, folder).groupBy("status").count().collect()]


def test_segment_profile_equals_means_of_its_clusters(spark, sf001):
    clusters = segmentation.kmeans_segments(spark, sf001).toPandas().set_index("loan_id")["cluster"]
    train = preparation.training_table(spark, sf001).toPandas().set_index("loan_id").loc[clusters.index]
    profile = segmentation.segment_profile(spark, sf001).toPandas()
    sizes = clusters.value_counts()
    for r in profile.itertuples():
        members = train[clusters == r.cluster]
        for c in set(profile.columns) & set(FEATURE_COLUMNS):
            assert math.isclose(getattr(r, c), members[c].astype(float).mean(), rel_tol=1e-9), c
        assert sizes[r.cluster] == r.n == len(members)


@pytest.mark.parametrize("job", ["client_segments", "economic_segments", "balance_segments"])
def test_segment_jobs_return_their_clusters(spark, sf001, job):
    found = getattr(segmentation, job)(spark, sf001).toPandas()
    assert list(found.columns) == ["loan_id", "status", "comp1", "comp2", "cluster"]
    assert found["loan_id"].is_unique and set(found["status"]) <= {-1, 1} and set(found["cluster"]) == {0, 1, 2}
    centres = found.groupby("cluster")[["comp1", "comp2"]].mean().sort_index().to_numpy()
    away = ((found[["comp1", "comp2"]].to_numpy()[:, None] - centres) ** 2).sum(2)
    assert (away.argmin(1) == found["cluster"]).all()
