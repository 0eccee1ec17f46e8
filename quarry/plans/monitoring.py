"""Jobs that watch a model's input and show what its predictions are worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.classify import risk_lift
from quarry.operators.drift import drift_report
from quarry.plans.staging import CONNECTIONS, SUBSCRIBERS, staged
from quarry.session import read_table


def capture_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attribute of the hold-out capture against the training capture, before it is scored."""
    captures = [read_table(spark, data_dir, name) for name in ("connections", "connections_holdout")]
    return drift_report(*captures, exclude={CONNECTIONS.key})


def subscriber_churn_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the held-out subscribers who left stand in each tenth of the ranking by predicted risk."""
    prepared = staged(spark, data_dir, SUBSCRIBERS, True).read(spark)
    return risk_lift(prepared, "yes", "no", [SUBSCRIBERS.key])
