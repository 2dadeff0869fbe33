"""Spark session tuning."""

from meterbook import session


def test_tune_session_preserves_startup_config(spark, monkeypatch):
    partitions_key = "spark.sql.files.minPartitionNum"
    timezone_key = "spark.sql.session.timeZone"
    monkeypatch.setattr(session, "TUNING", {partitions_key: "7", timezone_key: "UTC"})
    tuned = session.tune_session(spark.newSession())
    assert (tuned.conf.get(partitions_key), tuned.conf.get(timezone_key)) == (
        "7",
        "America/Havana",
    )
