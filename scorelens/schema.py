"""Declared schemas and constraints of the evaluation tables.

The model is a snowflake around ``evaluations``: a model answers a prompt (``ai_responses``), and
each evaluator gives a response one score per criterion. Constraints are kept as data so that
loading, auditing and quarantining all read the same rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LLM_MODELS = T.StructType([
    T.StructField("model_id", T.IntegerType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("release_date", T.DateType()),
])

PROMPTS = T.StructType([
    T.StructField("prompt_id", T.LongType()),
    T.StructField("prompt_text", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("difficulty_level", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

AI_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("prompt_id", T.LongType()),
    T.StructField("model_id", T.IntegerType()),
    T.StructField("response_text", T.StringType()),
    T.StructField("word_count", T.IntegerType()),
    T.StructField("latency_ms", T.IntegerType()),
    T.StructField("generated_at", T.TimestampNTZType()),
])

EVALUATORS = T.StructType([
    T.StructField("evaluator_id", T.IntegerType()),
    T.StructField("evaluator_name", T.StringType()),
    T.StructField("evaluator_type", T.StringType()),
    T.StructField("expertise_area", T.StringType()),
])

EVALUATION_CRITERIA = T.StructType([
    T.StructField("criteria_id", T.IntegerType()),
    T.StructField("criteria_name", T.StringType()),
    T.StructField("description", T.StringType()),
])

EVALUATIONS = T.StructType([
    T.StructField("evaluation_id", T.LongType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("evaluator_id", T.IntegerType()),
    T.StructField("criteria_id", T.IntegerType()),
    T.StructField("score", T.DecimalType(3, 1)),
    T.StructField("comments", T.StringType()),
    T.StructField("evaluated_at", T.TimestampNTZType()),
])

SCORE_BATCHES = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("evaluator_id", T.IntegerType()),
    T.StructField("criteria_id", T.IntegerType()),
    T.StructField("score", T.DecimalType(3, 1)),
    T.StructField("comments", T.StringType()),
    T.StructField("evaluated_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "llm_models": LLM_MODELS,
    "prompts": PROMPTS,
    "ai_responses": AI_RESPONSES,
    "evaluators": EVALUATORS,
    "evaluation_criteria": EVALUATION_CRITERIA,
    "evaluations": EVALUATIONS,
    "score_batches": SCORE_BATCHES,
}

# The six tables of the model, parents before children.
CORE_TABLES = ("llm_models", "prompts", "ai_responses", "evaluators", "evaluation_criteria", "evaluations")

# Primary key (the first column) of each table.
PRIMARY_KEYS = {
    "llm_models": "model_id",
    "prompts": "prompt_id",
    "ai_responses": "response_id",
    "evaluators": "evaluator_id",
    "evaluation_criteria": "criteria_id",
    "evaluations": "evaluation_id",
}

# Columns declared NOT NULL, primary keys included.
REQUIRED = {
    "llm_models": ("model_id", "model_name"),
    "prompts": ("prompt_id", "prompt_text", "category"),
    "ai_responses": ("response_id", "prompt_id", "model_id", "response_text"),
    "evaluators": ("evaluator_id", "evaluator_name"),
    "evaluation_criteria": ("criteria_id", "criteria_name"),
    "evaluations": ("evaluation_id", "response_id", "evaluator_id", "criteria_id"),
}

# Unique keys besides the primary keys.
UNIQUE_KEYS = {
    "evaluation_criteria": (("criteria_name",),),
    "evaluations": (("response_id", "evaluator_id", "criteria_id"),),
}

# Declared VARCHAR lengths, in characters.
MAX_LENGTHS = {
    "llm_models": {"model_name": 100, "provider": 100, "version": 50},
    "prompts": {"category": 50, "difficulty_level": 20},
    "evaluators": {"evaluator_name": 100, "evaluator_type": 20, "expertise_area": 100},
    "evaluation_criteria": {"criteria_name": 50},
}

# Allowed values of the two constrained text columns.
DIFFICULTY_LEVELS = ("easy", "medium", "hard")
EVALUATOR_TYPES = ("human", "expert", "llm_judge")

# Allowed score range, inclusive.
SCORE_MIN = 1
SCORE_MAX = 10


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_column: str


FOREIGN_KEYS = (
    ForeignKey("ai_responses", "prompt_id", "prompts", "prompt_id"),
    ForeignKey("ai_responses", "model_id", "llm_models", "model_id"),
    ForeignKey("evaluations", "response_id", "ai_responses", "response_id"),
    ForeignKey("evaluations", "evaluator_id", "evaluators", "evaluator_id"),
    ForeignKey("evaluations", "criteria_id", "evaluation_criteria", "criteria_id"),
)
