"""Spark configuration tuned for wide survey tables."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Answer codes compress so well that a table estimated at 10 MB can take up a gigabyte in
# memory. Join strategies are therefore chosen from AQE runtime statistics, never from estimates.
_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
}

# The JVM does not JIT-compile methods over 8000 bytes, and casting thirty columns generates one.
# With this limit Spark splits such a method instead, which runs several times faster.
_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}

RECOMMENDED_CONF = {**_JOIN_CONF, **_CODEGEN_CONF}

_REQUIRE_ALL_CLUSTER_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"

# Number of active contexts for each session and group of defaults.
_ref_counts: Counter[tuple] = Counter()
_ref_counts_lock = threading.Lock()


@contextmanager
def overriding(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings and restore the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_defaults_if_unset(
    spark: SparkSession, values: Mapping[str, str]
) -> dict[str, str]:
    """Return a group of defaults, or an empty dict if the session already sets any of them."""
    return {} if any(spark.conf.get(key, None) for key in values) else dict(values)


@contextmanager
def defaulting(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply a group of defaults, unless the session already sets any of them.

    The defaults stay until the last context exits, so jobs sharing a session may overlap in any order.
    """
    group_key = (spark, *values.items())
    with _ref_counts_lock:
        applied_conf = (
            values if _ref_counts[group_key] else get_defaults_if_unset(spark, values)
        )
        for key, value in applied_conf.items():
            spark.conf.set(key, value)
        if applied_conf:
            _ref_counts[group_key] += 1
    try:
        yield
    finally:
        with _ref_counts_lock:
            _ref_counts[group_key] -= bool(applied_conf)
            if not _ref_counts[group_key]:
                del _ref_counts[group_key]
                for key in applied_conf:
                    spark.conf.unset(key)


@contextmanager
def recommended_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply :data:`RECOMMENDED_CONF`, skipping groups the session already configures."""
    with defaulting(spark, _JOIN_CONF), defaulting(spark, _CODEGEN_CONF):
        yield


def reuse_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let joins reuse an existing partitioning on a subset of their join keys.

    A panel built and written within this context shuffles each role's variables only once.
    """
    return defaulting(spark, {_REQUIRE_ALL_CLUSTER_KEYS: "false"})


def is_shuffle_reuse_enabled(spark: SparkSession) -> bool:
    """Return whether joins can reuse a partitioning on a subset of their keys (:func:`reuse_shuffles`)."""
    return spark.conf.get(_REQUIRE_ALL_CLUSTER_KEYS).lower() == "false"
