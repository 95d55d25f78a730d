"""Report jobs over the tables stored under a folder, exactly as stored (no cleaning)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorelens.operators import reports as R
from scorelens.sources.tables import load_tables


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Average score and evaluation count per model name."""
    return R.model_leaderboard(load_tables(spark, folder))


def model_criterion_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Average score per model name and criterion."""
    return R.model_criterion_scores(load_tables(spark, folder))


def weak_model_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Model and category pairs averaging below 6."""
    return R.weak_model_categories(load_tables(spark, folder))


def rank_models_in_category(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of each model name within each stored category."""
    return R.rank_models_in_category(load_tables(spark, folder))


def above_average_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 responses whose mean beats the overall mean."""
    return R.above_average_responses(load_tables(spark, folder))


def response_quality_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Top 30 responses with their quality tier."""
    return R.response_quality_tiers(load_tables(spark, folder))


def quality_tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Scored responses per model name and quality tier."""
    return R.quality_tier_counts(load_tables(spark, folder))


def rank_responses_in_category(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of every scored response within its stored category."""
    return R.rank_responses_in_category(load_tables(spark, folder))


def running_model_score(spark: SparkSession, folder: str) -> DataFrame:
    """Daily and running mean score per model name."""
    return R.running_model_score(load_tables(spark, folder))


def evaluator_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 responses by the spread of their scores."""
    return R.evaluator_disagreement(load_tables(spark, folder))


def model_performance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary per model name, category and criterion, published as a temporary view."""
    return R.publish_summary(load_tables(spark, folder))


def summary_page(spark: SparkSession, folder: str) -> DataFrame:
    """First 20 rows of the published performance summary in key order."""
    return R.summary_page(R.publish_summary(load_tables(spark, folder)))


def criterion_score_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Sample standard deviation of scores per criterion."""
    return R.criterion_score_spread(load_tables(spark, folder))


def model_score_range(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest score per model name."""
    return R.model_score_range(load_tables(spark, folder))


def category_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Best model name in each stored category."""
    return R.category_leaders(load_tables(spark, folder))


def category_model_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Gap between best and worst model in each stored category."""
    return R.category_model_spread(load_tables(spark, folder))


def model_score_standard_error(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score per model name with standard error and 95% interval."""
    return R.model_score_standard_error(load_tables(spark, folder))


def evaluator_type_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Average score per model name and evaluator type."""
    return R.evaluator_type_model_scores(load_tables(spark, folder))


def model_difficulty_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Average score per model name and difficulty level."""
    return R.model_difficulty_scores(load_tables(spark, folder))


def evaluation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Responses and evaluated responses per model name."""
    return R.evaluation_coverage(load_tables(spark, folder))


def response_details(spark: SparkSession, folder: str) -> DataFrame:
    """Ten joined responses with model name and category."""
    return R.response_details(load_tables(spark, folder))


def score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count of each score value per model name."""
    return R.score_distribution(load_tables(spark, folder))


def model_latency_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Latency summary per model name."""
    return R.model_latency_profile(load_tables(spark, folder))


def review_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from generation to scoring per evaluator type."""
    return R.review_delay_profile(load_tables(spark, folder))


def criterion_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of response scores between pairs of criteria."""
    return R.criterion_correlation(load_tables(spark, folder))


def difficulty_gap_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """How far hard prompts score above easy ones, per model name and month."""
    return R.difficulty_gap_over_time(load_tables(spark, folder))
