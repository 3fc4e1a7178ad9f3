"""Tests for configuring an externally managed SparkSession."""

from clickspark import configure


def test_configure_applies_required_settings_and_preserves_user_tuning(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    session.conf.set("spark.sql.shuffle.partitions", "13")
    configure(session)
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert session.conf.get("spark.sql.shuffle.partitions") == "13"
    assert "RocksDB" in session.conf.get("spark.sql.streaming.stateStore.providerClass")
