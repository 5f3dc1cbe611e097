"""The consumption model, and features that may not know their own day. The small tables
are made up for the tests."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from featureline.operators.models import save_regressor
from featureline.plans import energy

SCHEMA = "site_id long, reading_date date, " + ", ".join(f"{c} double" for c in energy.MEASURES)


def test_held_out_readings_are_predicted(spark, root):
    rows = energy.energy_model_training_job(spark, root).toPandas()
    total = ((rows.actual - rows.actual.mean()) ** 2).sum()
    assert len(rows) >= 100 and rows.notna().all().all()
    assert 1 - ((rows.actual - rows.predicted) ** 2).sum() / total >= 0.5


@pytest.mark.parametrize("target", ["absent", "name"])
def test_targets_that_are_no_numbers_are_refused(spark, tmp_path, target):
    rows = spark.createDataFrame([("a", 1.0)], "name string, x double")
    with pytest.raises(ValueError, match=target):
        save_regressor(rows, target, ["x"], str(tmp_path / "model"))


def test_a_day_changes_no_feature_of_its_own_or_earlier_days(spark):
    first = date(2024, 1, 1)
    rows = [(1, first + timedelta(k), None if k == 4 else float(k), None, k / 2, 1.0, None) for k in range(0, 30, 2)]
    changed = [r if r[1] != first + timedelta(14) else (*r[:2], 500.0, 1.0, 2.0, 3.0, 4.0) for r in rows]

    def features(own):
        found = energy.point_in_time_features(spark.createDataFrame(own + [(1, None, 9.0, 9.0, 9.0, 9.0, 9.0)], SCHEMA)).collect()
        return {r["reading_date"]: tuple(r)[3:] for r in found}

    a, b = features(rows), features(changed)
    assert all(a[d] == b[d] for d in a if d <= first + timedelta(14))
    assert a[first + timedelta(16)] != b[first + timedelta(16)]
    assert a[first] == (None,) * 7
    assert a[first + timedelta(8)] == (6.0, None, 3.0, 1.0, None, 2, 4.0)
