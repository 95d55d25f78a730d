"""Cleaning: duplicate prompts with their dependants, category spelling, padding, word counts,
and one score per (response, evaluator, criterion).

Every operator returns a new DataFrame; stored tables are never changed in place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.functions.text import strip_spaces, word_count
from scorelens.operators.profiling import text_digest

EVALUATION_KEY = ("response_id", "evaluator_id", "criteria_id")


def duplicate_prompt_ids(prompts: DataFrame) -> DataFrame:
    """Ids of every copy of an exact prompt text except the lowest id.

    The lowest id per text digest comes from a hash aggregate that combines map-side, so a text
    repeated across a third of the table costs no more than any other; the ids are then matched
    against it with an equi-join, which adaptive execution splits if one digest is skewed.
    """
    keyed = prompts.select("prompt_id", text_digest().alias("digest"))
    first = keyed.groupBy("digest").agg(F.min("prompt_id").alias("keep_id"))
    return (
        keyed.join(first, "digest")
        .where(F.col("prompt_id") != F.col("keep_id"))
        .select("prompt_id")
    )


def duplicate_responses(responses: DataFrame, dup_ids: DataFrame) -> DataFrame:
    """Response ids whose prompt is a duplicate."""
    return responses.join(dup_ids, "prompt_id", "left_semi").select("response_id")


def cascade_evaluations(evaluations: DataFrame, responses: DataFrame, dup_ids: DataFrame) -> DataFrame:
    """Evaluations without the scores of responses to duplicate prompts.

    ``responses`` must be the responses from before duplicate responses are removed.
    """
    kept = evaluations.join(duplicate_responses(responses, dup_ids), "response_id", "left_anti")
    return kept.select(*evaluations.columns)


def cascade_responses(responses: DataFrame, dup_ids: DataFrame) -> DataFrame:
    """Responses without those to duplicate prompts; orphans are kept."""
    return responses.join(dup_ids, "prompt_id", "left_anti").select(*responses.columns)


def dedup_prompts(prompts: DataFrame, dup_ids: DataFrame | None = None) -> DataFrame:
    """Prompts without duplicates: each exact text keeps its lowest id."""
    if dup_ids is None:
        dup_ids = duplicate_prompt_ids(prompts)
    return prompts.join(dup_ids, "prompt_id", "left_anti").select(*prompts.columns)


def normalize_categories(prompts: DataFrame) -> DataFrame:
    """Category lower-cased after removing leading and trailing U+0020 spaces."""
    return prompts.withColumn("category", F.lower(strip_spaces("category")))


def trim_responses(responses: DataFrame) -> DataFrame:
    """Response text without leading and trailing U+0020 spaces."""
    return responses.withColumn("response_text", strip_spaces("response_text"))


def impute_word_counts(responses: DataFrame) -> DataFrame:
    """Null word counts filled with the word count of the text; recorded counts stay."""
    return responses.withColumn(
        "word_count", F.coalesce(F.col("word_count"), word_count("response_text"))
    )


def dedup_evaluations(evaluations: DataFrame) -> DataFrame:
    """One row per (response, evaluator, criterion): the first-inserted (lowest id) row.

    A single aggregation keeps, per key, the row with the lowest id (``min_by``); it combines on the
    map side, so re-deliveries and a hot key shrink before the one shuffle, and exact copies of the
    kept row collapse with it.
    """
    others = [c for c in evaluations.columns if c not in EVALUATION_KEY]
    first = evaluations.groupBy(*EVALUATION_KEY).agg(
        F.min_by(F.struct(*others), F.col("evaluation_id")).alias("row")
    )
    return first.select(*EVALUATION_KEY, "row.*").select(*evaluations.columns)


def cleaning_changes(prompts: DataFrame, responses: DataFrame, evaluations: DataFrame, dup_ids: DataFrame) -> DataFrame:
    """Every row that cleaning removes and every value that it changes, with the values before and after.

    The stored values travel through the cleaning steps beside the cleaned ones, so no table is joined with its cleaned
    copy. Copies of a removed row are one row of the result, and ``num_rows`` counts them. Ids of prompts and responses must be unique.
    """
    gone = {
        "prompts": prompts.join(dup_ids, "prompt_id", "left_semi").select("prompt_id"),
        "ai_responses": duplicate_responses(responses, dup_ids),
        "evaluations": evaluations.join(duplicate_responses(responses, dup_ids), "response_id", "left_semi").select("evaluation_id"),
    }
    none = F.lit(None).cast("string")
    log = []
    for table, ids in gone.items():
        counts = ids.groupBy(F.col(ids.columns[0]).cast("bigint").alias("row_id")).agg(F.count("*").alias("num_rows"))
        log.append(counts.select(
            F.lit(table).alias("table_name"), "row_id", F.lit("removed").alias("change"), none.alias("column_name"),
            none.alias("old_value"), none.alias("new_value"), "num_rows",
        ))

    def changed(table: str, cleaned: DataFrame, *columns: str) -> DataFrame:
        values = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"stored.{c}").cast("string").alias("old_value"), F.col(c).cast("string").alias("new_value"))
            for c in columns
        ])
        differing = F.filter(values, lambda v: ~v.old_value.eqNullSafe(v.new_value))
        return cleaned.select(
            F.lit(table).alias("table_name"), F.col(cleaned.columns[0]).cast("bigint").alias("row_id"), F.lit("changed").alias("change"),
            F.inline(differing), F.lit(1).cast("bigint").alias("num_rows"),
        )

    stored = prompts.select("prompt_id", "category", F.struct("category").alias("stored"))
    log.append(changed("prompts", normalize_categories(dedup_prompts(stored, dup_ids)), "category"))
    stored = responses.select("response_id", "prompt_id", "response_text", "word_count", F.struct("response_text", "word_count").alias("stored"))
    cleaned = impute_word_counts(trim_responses(cascade_responses(stored, dup_ids)))
    log.append(changed("ai_responses", cleaned, "response_text", "word_count"))
    return reduce(DataFrame.unionByName, log)
