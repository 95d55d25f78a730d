"""Jobs that tell how far the stored scores can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorelens.operators import trust
from scorelens.sources.tables import load_tables


def criterion_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement of evaluators beyond chance, per criterion."""
    return trust.criterion_reliability(load_tables(spark, folder))


def judge_preference_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How often each automated judge prefers the answers that people prefer."""
    return trust.judge_preference_agreement(load_tables(spark, folder))


def evaluator_influence(spark: SparkSession, folder: str) -> DataFrame:
    """What each evaluator's scores change on the leaderboard."""
    return trust.evaluator_influence(load_tables(spark, folder))
