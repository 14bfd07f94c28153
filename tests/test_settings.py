"""Tests for scoped Spark config defaults when several jobs share a session."""

from panelweave.settings import defaulting, overriding

CONF_KEY = "spark.sql.maxMetadataStringLength"


def test_defaults_persist_until_last_overlapping_context_exits(spark):
    first = defaulting(spark, {CONF_KEY: "77"})
    second = defaulting(spark, {CONF_KEY: "77"})
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(CONF_KEY) == "77"
    assert spark.conf.get(CONF_KEY, None) is None


def test_explicit_session_conf_takes_precedence_over_defaults(spark):
    with overriding(spark, {CONF_KEY: "55"}):
        with defaulting(spark, {CONF_KEY: "77"}):
            assert spark.conf.get(CONF_KEY) == "55"
        assert spark.conf.get(CONF_KEY) == "55"
