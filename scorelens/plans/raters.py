"""Jobs comparing evaluators and models over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorelens.operators import comparisons as K
from scorelens.operators import raters as Q
from scorelens.sources.tables import load_table, load_tables


def pairwise_evaluator_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement of each pair of evaluators on shared items."""
    return Q.pairwise_evaluator_agreement(load_table(spark, folder, "evaluations"))


def evaluator_leniency(spark: SparkSession, folder: str) -> DataFrame:
    """Leniency of each evaluator against the others on the same items."""
    return Q.evaluator_leniency(load_table(spark, folder, "evaluations"))


def evaluator_bias_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares evaluator biases."""
    return Q.evaluator_bias_calibration(load_table(spark, folder, "evaluations"))


def calibrated_model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Model means after removing fitted evaluator biases."""
    db = load_tables(spark, folder)
    biases = Q.evaluator_bias_calibration(db.evaluations)
    return Q.calibrated_model_leaderboard(db.evaluations, db.ai_responses, db.llm_models, biases)


def consensus_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Reliability-weighted consensus per response and criterion."""
    return Q.consensus_scores(load_table(spark, folder, "evaluations"))


def judge_score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Linear map from automated-judge to person scores per criterion."""
    db = load_tables(spark, folder)
    return Q.judge_score_calibration(db.evaluations, db.evaluators, db.evaluation_criteria)


def head_to_head_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Wins, losses and ties per pair of model names."""
    return K.head_to_head_win_rates(load_tables(spark, folder))


def bradley_terry_model_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Bradley-Terry strength per model name."""
    return K.bradley_terry_model_strength(load_tables(spark, folder))


def evaluator_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly leniency of each evaluator."""
    return Q.evaluator_drift(load_table(spark, folder, "evaluations"))


def rescore_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """How often and how much each evaluator changes a score on re-scoring."""
    return Q.rescore_deltas(load_table(spark, folder, "evaluations"))
