"""Tests for the session config overrides applied by multi-step operators."""

from __future__ import annotations

import pytest

from presslake.llm.corpus import stored_result, stored_steps
from presslake.operators.staging import stage
from tests.checks import settings

AQE_DISABLED = {"spark.sql.adaptive.enabled": "false"}
TINY_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def test_splits_skewed_join_key_when_session_disables_aqe(spark):
    skewed_df = spark.range(0, 80_000, numPartitions=8).selectExpr(
        "id", "IF(id % 4 = 0, id, 0) AS key"
    )
    keys_df = stage(spark.range(80_000).toDF("key"), "keys")

    @stored_result
    def join_with_partition_id(df):
        return df.join(keys_df, "key").selectExpr("*", "spark_partition_id() AS task")

    with settings(spark, AQE_DISABLED | TINY_PARTITIONS):
        assert (
            join_with_partition_id(skewed_df)
            .filter("key = 0")
            .select("task")
            .distinct()
            .count()
            > 1
        )


def test_restores_session_config_after_failure(spark):
    with settings(spark, AQE_DISABLED):
        with pytest.raises(RuntimeError), stored_steps(spark):
            raise RuntimeError
        assert spark.conf.get("spark.sql.adaptive.enabled") == "false"
