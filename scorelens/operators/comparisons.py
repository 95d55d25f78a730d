"""Head-to-head comparison of model names on shared prompts, and Bradley-Terry strengths.

A model name's prompt score is the exact mean of the non-null scores of its responses to the
prompt. Pairs are formed per prompt among the model names that answered it, so the rows per
prompt are bounded by the number of model names (a dimension).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.functions.scores import merge_sums
from scorelens.operators.reports import response_sums
from scorelens.sources.tables import EvalTables


def prompt_scores(db: EvalTables) -> DataFrame:
    """(prompt_id, model_name, s10, n_scores) for names with a non-null score on the prompt."""
    g = response_sums(db).groupBy("prompt_id", "model_name").agg(*merge_sums())
    return g.where(F.col("n_scores") > 0).select("prompt_id", "model_name", "s10", "n_scores")


def pair_outcomes(db: EvalTables) -> DataFrame:
    """One row per prompt and pair of model names (model_a < model_b) with the comparison sign."""
    p = prompt_scores(db)
    a = p.select("prompt_id", F.col("model_name").alias("model_a"), F.col("s10").alias("sa"), F.col("n_scores").alias("na"))
    b = p.select("prompt_id", F.col("model_name").alias("model_b"), F.col("s10").alias("sb"), F.col("n_scores").alias("nb"))
    j = a.join(b, "prompt_id").where(F.col("model_a") < F.col("model_b"))
    # Compare sa/na with sb/nb exactly by cross-multiplying.
    lhs = F.col("sa").cast("decimal(38,0)") * F.col("nb").cast("decimal(38,0)")
    rhs = F.col("sb").cast("decimal(38,0)") * F.col("na").cast("decimal(38,0)")
    return j.select("prompt_id", "model_a", "model_b", F.signum(lhs - rhs).cast("int").alias("sign"))


def head_to_head_win_rates(db: EvalTables) -> DataFrame:
    """Wins, losses and ties of each pair of model names over shared prompts."""
    o = pair_outcomes(db)
    return o.groupBy("model_a", "model_b").agg(
        F.count(F.lit(1)).alias("num_prompts"),
        F.count(F.when(F.col("sign") > 0, 1)).alias("wins_a"),
        F.count(F.when(F.col("sign") < 0, 1)).alias("wins_b"),
        F.count(F.when(F.col("sign") == 0, 1)).alias("ties"),
    )


def fit_bradley_terry(pdf: pd.DataFrame, tol: float = 1e-12, max_iter: int = 100000) -> pd.DataFrame:
    """Maximum-likelihood Bradley-Terry strengths from pair totals (ties count half to each).

    Names that never win or never lose have no finite maximum; they are removed (repeatedly, as
    removing one can leave another without a win or a loss) and get a null strength. The rest are
    fitted with the minorisation-maximisation updates and normalised to zero mean log strength.
    """
    names = sorted(set(pdf["model_a"]) | set(pdf["model_b"]))
    idx = {n: i for i, n in enumerate(names)}
    k = len(names)
    wins = np.zeros((k, k))
    for a, b, n, wa, wb, t in pdf[["model_a", "model_b", "num_prompts", "wins_a", "wins_b", "ties"]].itertuples(index=False):
        i, j = idx[a], idx[b]
        wins[i, j] += wa + 0.5 * t
        wins[j, i] += wb + 0.5 * t
    games = wins + wins.T
    num_comparisons = games.sum(axis=1)
    total_wins = wins.sum(axis=1)
    active = np.ones(k, dtype=bool)
    while True:
        sub_w = wins[np.ix_(active, active)]
        sub_g = games[np.ix_(active, active)]
        w = sub_w.sum(axis=1)
        lost = (sub_g - sub_w).sum(axis=1)
        bad = (w <= 0) | (lost <= 0)
        if not bad.any():
            break
        act_idx = np.flatnonzero(active)
        active[act_idx[bad]] = False
        if not active.any():
            break
    log_s = np.full(k, np.nan)
    if active.sum() >= 2:
        sub_w = wins[np.ix_(active, active)]
        sub_g = games[np.ix_(active, active)]
        w = sub_w.sum(axis=1)
        p = np.ones(active.sum())
        for _ in range(max_iter):
            denom = (sub_g / (p[:, None] + p[None, :])).sum(axis=1)
            new = w / denom
            new = new / np.exp(np.mean(np.log(new)))
            done = np.max(np.abs(np.log(new) - np.log(p))) < tol
            p = new
            if done:
                break
        else:
            raise RuntimeError(f"strengths still move after {max_iter} rounds")
        log_s[active] = np.log(p) - np.mean(np.log(p))
    return pd.DataFrame(
        {
            "model_name": names,
            "num_comparisons": num_comparisons.astype("int64"),
            "wins": total_wins,
            "log_strength": [None if np.isnan(v) else float(v) for v in log_s],
        }
    )


def bradley_terry_model_strength(db: EvalTables) -> DataFrame:
    """Bradley-Terry log strength per model name from head-to-head outcomes on shared prompts.

    Outcomes are reduced to one row per pair of names in Spark; the fit runs on those pair totals
    (at most names squared rows) in one task.
    """
    totals = head_to_head_win_rates(db)
    return totals.groupBy(F.lit(1).alias("g")).applyInPandas(
        lambda pdf: fit_bradley_terry(pdf),
        "model_name string, num_comparisons bigint, wins double, log_strength double",
    )
