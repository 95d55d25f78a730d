"""Job that plans the next round of ratings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.operators.rating_rounds import assign_once, open_responses
from scorelens.sources.storage import new_output_dir
from scorelens.sources.tables import load_table


def plan_rating_round(spark: SparkSession, folder: str, target: int = 2) -> DataFrame:
    """New assignments of people to responses, so that ``target`` evaluators have scored every response.

    Raters are evaluators of type human or expert. Nobody gets a response that they have scored. If a response has too few
    raters left, it gets all of them. Once every assignment has been scored, the next plan is empty.
    """
    work = new_output_dir(spark, "plan_rating_round")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    people = load_table(spark, folder, "evaluators").where(F.col("evaluator_type").isin("human", "expert"))
    raters = sorted(r.evaluator_id for r in people.select("evaluator_id").distinct().collect())
    waiting = stored(open_responses(load_table(spark, folder, "ai_responses"), load_table(spark, folder, "evaluations"), target), "open")
    rounds, served = [], waiting.where("false")
    for have in range(target):
        # Those with the fewest evaluators come first, and join the next ones.
        now = waiting.where(F.size("taken") == have).unionByName(served)
        new = stored(assign_once(now, raters), f"round-{have}")
        rounds.append(new.select("response_id", "evaluator_id"))
        served = new.select("response_id", F.concat("taken", F.array("evaluator_id")).alias("taken"))
    return reduce(DataFrame.unionByName, rounds)
