"""The jobs' command line."""

from __future__ import annotations

import datetime as dt

import pytest

from cartsight.__main__ import main
from cartsight.plans import features, serving, sessions
from cartsight.sources import tables


def test_options_reach_the_job(spark, data_dir, tmp_path, capsys):
    folder = f"{data_dir}/sf0.001"
    main(["quarantine", folder, "--output", str(tmp_path / "rejected")])
    assert "malformed" in capsys.readouterr().out
    assert tables.read_table(spark, str(tmp_path / "rejected")).count() > 0
    with pytest.raises(ValueError, match="rejected"):
        main(["quarantine", folder, "--output", str(tmp_path / "strict"), "--strict"])


def test_sessions_are_built_replayed_published_and_materialized(spark, data_dir, tmp_path, capsys):
    folder, stored = f"{data_dir}/sf0.001", str(tmp_path / "sessions")
    main(["sessions", folder, "--output", stored, "--seed", "7", "--max-orders", "40", "--abandon-ratio", "1"])
    table = tables.read_table(spark, stored)
    assert table.count() == 80 and table.where("purchased_within_session = 1").count() == 40

    main(["replay", folder, "--output", str(tmp_path / "topic"), "--sessions", stored, "--count", "5"])
    assert spark.read.parquet(str(tmp_path / "topic")).select("key").distinct().count() == 5

    one = table.orderBy("session_ts").first().session_id
    publish = ["publish", folder, "--sessions", stored, "--publish-only", "--output"]
    main([*publish, str(tmp_path / "one"), "--session", one])
    assert {r.key for r in spark.read.parquet(str(tmp_path / "one")).collect()} == {one}
    with pytest.raises(LookupError):
        main([*publish, str(tmp_path / "none"), "--session", "unheard-of"])

    store = str(tmp_path / "store")
    main(["materialize", folder, "--store", store, "--end", "2018-03-01T02:00:00+02:00"])
    assert features.recorded_end(spark, store) == dt.datetime(2018, 3, 1)
    assert "seller" in capsys.readouterr().out


def test_a_published_session_is_scored_with_its_last_state(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    row = serving.publish_and_score_session(spark, folder).first()
    newest = sessions.session_lookup(spark, folder).first()
    assert row.session_id == newest.session_id and row.source == "online"
    assert 1 <= row.events_published - max(newest.session_page_views, 1) <= 3
    assert row.features["session_page_views"] == max(newest.session_page_views, 1)
    assert row.features["checkout_started"] == 1
    assert row.features["minutes_since_last_event"] == pytest.approx(1 / 60)
    assert 0 <= row.conversion_probability <= 1 and row.will_purchase == (row.conversion_probability >= 0.5)


def test_drift_report_is_written_before_the_job_fails(spark, data_dir, tmp_path):
    report = str(tmp_path / "report")
    with pytest.raises(RuntimeError, match="drift"):
        main(["drift", f"{data_dir}/sf0.001", "--share", "0", "--fail-on-drift", "--output", report])
    assert tables.read_table(spark, report).first().dataset_drift


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        main(["unheard-of", "folder"])
