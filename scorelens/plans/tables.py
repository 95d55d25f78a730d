"""Jobs that profile, clean and audit the tables stored under a folder.

Each function reads the stored tables as they are and returns one operator's result; the
multi-step jobs that write tables live in ``scorelens.plans.load``, ``clean`` and ``validate``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorelens.operators import cleaning as C
from scorelens.operators import profiling as P
from scorelens.operators import validation as V
from scorelens.sources.tables import load_table, load_tables


def preview_table(spark: SparkSession, folder: str) -> DataFrame:
    """Ten stored prompts."""
    return P.preview_table(load_table(spark, folder, "prompts"), 10)


def load_evaluations(spark: SparkSession, folder: str) -> DataFrame:
    """Typed scan of the stored evaluations."""
    return load_table(spark, folder, "evaluations")


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of prompts, responses, evaluators and evaluations."""
    return P.table_row_counts(load_tables(spark, folder))


def distinct_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stored category spellings."""
    return P.distinct_categories(load_table(spark, folder, "prompts"))


def prompt_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Prompts per stored category and difficulty."""
    return P.prompt_distribution(load_table(spark, folder, "prompts"))


def responses_per_model(spark: SparkSession, folder: str) -> DataFrame:
    """Responses per model name, zero included."""
    return P.responses_per_model(load_tables(spark, folder))


def find_duplicate_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Prompt texts stored more than once."""
    return P.find_duplicate_prompts(load_table(spark, folder, "prompts"))


def evaluator_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Workload and scoring profile per evaluator."""
    return P.evaluator_activity(load_tables(spark, folder))


def duplicate_prompt_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of duplicate prompts."""
    return C.duplicate_prompt_ids(load_table(spark, folder, "prompts"))


def cascade_evaluations(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluations without scores of responses to duplicate prompts."""
    db = load_tables(spark, folder)
    return C.cascade_evaluations(db.evaluations, db.ai_responses, C.duplicate_prompt_ids(db.prompts))


def cascade_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Responses without those to duplicate prompts."""
    db = load_tables(spark, folder)
    return C.cascade_responses(db.ai_responses, C.duplicate_prompt_ids(db.prompts))


def dedup_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Prompts with each exact text kept once."""
    return C.dedup_prompts(load_table(spark, folder, "prompts"))


def normalize_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Prompts with trimmed, lower-cased categories."""
    return C.normalize_categories(load_table(spark, folder, "prompts"))


def trim_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Responses with space-trimmed text."""
    return C.trim_responses(load_table(spark, folder, "ai_responses"))


def impute_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Responses with missing word counts filled."""
    return C.impute_word_counts(load_table(spark, folder, "ai_responses"))


def dedup_evaluations(spark: SparkSession, folder: str) -> DataFrame:
    """One first-inserted score per response, evaluator and criterion."""
    return C.dedup_evaluations(load_table(spark, folder, "evaluations"))


def incomplete_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Responses missing text, word count or latency."""
    return V.incomplete_responses(load_table(spark, folder, "ai_responses"))


def out_of_range_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores outside 1 to 10."""
    return V.out_of_range_scores(load_table(spark, folder, "evaluations"))


def unevaluated_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Responses without any evaluation row."""
    db = load_tables(spark, folder)
    return V.unevaluated_responses(db.ai_responses, db.evaluations)


def orphan_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Responses whose prompt does not exist."""
    db = load_tables(spark, folder)
    return V.orphan_responses(db.ai_responses, db.prompts)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls in required columns."""
    return V.check_not_null(load_tables(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated unique keys."""
    return V.check_unique(load_tables(spark, folder))


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Values outside their domains and over-long texts."""
    return V.check_domains(load_tables(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Broken foreign keys."""
    return V.check_foreign_keys(load_tables(spark, folder))


def duplicate_generations(spark: SparkSession, folder: str) -> DataFrame:
    """Prompt and model pairs with more than one response."""
    return V.duplicate_generations(load_table(spark, folder, "ai_responses"))


def word_count_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Responses whose recorded word count is wrong."""
    return V.word_count_mismatch(load_table(spark, folder, "ai_responses"))
