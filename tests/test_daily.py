"""Daily runs that go on from one another, and one that fails halfway."""

from __future__ import annotations

import datetime as dt

import pytest

from cartsight.plans import daily


def test_runs_continue_from_the_one_before(spark, data_dir, tmp_path, monkeypatch):
    raw, home = f"{data_dir}/sf0.001", str(tmp_path / "home")
    calls = []
    for module, name in ((daily.warehouse, "refresh_marts"), (daily.monitoring, "drift_monitor")):
        real = getattr(module, name)
        monkeypatch.setattr(module, name, lambda *a, _real=real, _name=name, **k: calls.append(_name) or _real(*a, **k))
    with monkeypatch.context() as broken:
        broken.setattr(daily.training, "run_training", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            daily.retraining_replay(spark, raw, home)
    assert calls == ["refresh_marts", "drift_monitor"]
    first, second = daily.retraining_replay(spark, raw, home, daily.REPLAYED_ENDS[1::-1]).collect()
    assert calls == ["refresh_marts", "drift_monitor"] * 2  # the first run went on with its failed step
    assert (first.end_time, first.previous_end_time) == (dt.datetime(2018, 7, 1), None)
    assert (second.end_time, second.previous_end_time) == (dt.datetime(2018, 8, 1), dt.datetime(2018, 7, 1))
    assert (first.drift_source, second.drift_source) == ("parquet_time_split", "parquet_vs_reference")
    assert first.purchases < second.purchases and first.snapshot_users < second.snapshot_users
    assert first.promoted == (first.test_roc_auc >= 0.65)
    served = second.end_time if second.promoted else first.end_time if first.promoted else None
    assert second.served_end_time == served
