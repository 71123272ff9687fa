"""Classification metrics, computed with aggregations so that they scale to any number of rows.

A predictions DataFrame has ``model_name``, the true ``label``, the ``predicted`` label and, for
the ranking metrics, the ``probabilities`` of the ratings 0 to 6.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    map_from_entries,
    percentile_approx,
    posexplode_outer,
    rint,
    row_number,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from staylens.functions.core import typed_literal
from staylens.functions.numbers import share
from staylens.operators.sizing import limit_partitions
from staylens.schema import RATINGS

SCORE_COLUMNS = ("precision_score", "recall_score", "f1")
F1_WEIGHT, AUC_WEIGHT = 0.6, 0.4

PROBABILITY_DECIMALS = 12
LEVELS_PER_BLOCK = 10**6
SKETCH_QUANTILES = 400


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Return each model's full 7x7 confusion matrix of true and predicted ratings."""
    ratings = typed_literal(RATINGS, "array<int>")
    cell = array("true_rating", "predicted_rating")
    return (
        predictions.groupBy("model_name", array("label", "predicted").alias("cell"))
        .count()
        .groupBy("model_name")
        .agg(map_from_entries(collect_list(struct("cell", "count"))).alias("counts"))
        .withColumn("true_rating", explode(ratings))
        .withColumn("predicted_rating", explode(ratings))
        .withColumn("case_count", zeroifnull(try_element_at("counts", cell)))
        .drop("counts")
    )


def class_scores(predictions: DataFrame) -> DataFrame:
    """Compute counts, precision, recall and F1 per model for each true or predicted class."""
    class_counts_sql = """inline(array(
        struct(label, n AS support, 0L AS predicted_count, if(label = predicted, n, 0L) AS correct),
        struct(predicted AS label, 0L AS support, n AS predicted_count, 0L AS correct)))"""
    counts = (
        predictions.groupBy("model_name", "label", "predicted")
        .agg(count("*").alias("n"))
        .selectExpr("model_name", class_counts_sql)
        .groupBy("model_name", "label")
        .agg(
            F.sum("support").alias("support"),
            F.sum("predicted_count").alias("predicted_count"),
            F.sum("correct").alias("correct_count"),
        )
    )
    return counts.withColumns(
        {
            "precision_score": share("correct_count", "predicted_count"),
            "recall_score": share("correct_count", "support"),
            "f1": share(expr("2 * correct_count"), expr("support + predicted_count")),
        }
    )


def class_report(predictions: DataFrame) -> DataFrame:
    """Return per-class scores plus 'macro' and 'weighted' average rows for each model."""
    report_rows_sql = """inline(array(
        struct(string(label) AS class_name, 1L AS weight),
        struct('macro' AS class_name, 1L AS weight),
        struct('weighted' AS class_name, support AS weight)))"""
    return (
        class_scores(predictions)
        .selectExpr("*", report_rows_sql)
        .groupBy("model_name", "class_name")
        .agg(
            F.sum("support").alias("support"),
            *[
                expr(f"sum({score} * weight) / sum(weight) AS {score}")
                for score in SCORE_COLUMNS
            ],
        )
    )


def compute_roc_auc(predictions: DataFrame) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC for each model and rating.

    AUC is the fraction of (positive, negative) pairs ranked correctly. To avoid sorting all rows
    in one task, probabilities are quantised to twelve decimals, counted and merged in two stages:
    within blocks sharing the first six decimals, then across blocks. This limits each window
    partition to about a million narrow rows, regardless of data size or skew.
    """
    group_cols = ["model_name", "rating"]
    level = rint(col("probability") * 10.0**PROBABILITY_DECIMALS).cast("bigint")
    counts = _count_by_level(
        _expand_one_vs_rest(predictions, ["model_name"]).withColumn("level", level),
        group_cols,
    )
    with_block = counts.withColumn("block", expr(f"level div {LEVELS_PER_BLOCK}"))
    blocks = _merge_ranges(with_block, [*group_cols, "block"]).withColumnRenamed(
        "block", "level"
    )
    return _merge_ranges(blocks, group_cols).selectExpr(
        *group_cols,
        "positives",
        "negatives",
        "try_divide(wins, double(positives) * negatives) AS roc_auc",
    )


def sketched_roc_areas(predictions: DataFrame, per: Sequence[str]) -> DataFrame:
    """Approximate ``compute_roc_auc`` to within about 0.003 using quantile sketches.

    Only two sketches per group are shuffled. Positives and negatives are each represented by
    evenly spaced quantiles, so the error does not depend on how the probabilities are distributed.
    """
    group_cols = [*per, "rating"]
    midpoints = [(step + 0.5) / SKETCH_QUANTILES for step in range(SKETCH_QUANTILES)]
    quantiles = percentile_approx(
        "probability", typed_literal(midpoints, "array<double>"), 10_000
    )
    quantile_points = (
        _expand_one_vs_rest(limit_partitions(predictions), per)
        .groupBy(*group_cols, "positive")
        .agg(count("*").alias("cases"), quantiles.alias("levels"))
        .select(
            *group_cols, "positive", "cases", explode_outer("levels").alias("level")
        )
    )
    by_level = Window.partitionBy(*group_cols).orderBy("level")
    negatives = count_if(~col("positive"))
    negatives_below = (
        negatives.over(by_level) - negatives.over(by_level.rangeBetween(0, 0)) / 2
    )
    return (
        quantile_points.withColumn("beaten", negatives_below)
        .groupBy(*group_cols)
        .agg(
            expr("max(if(positive, cases, 0)) AS positives"),
            expr("max(if(positive, 0, cases)) AS negatives"),
            expr(
                "try_divide(avg(if(positive, beaten, NULL)), count_if(NOT positive)) AS approx_auc"
            ),
        )
    )


def rank_models(predictions: DataFrame) -> DataFrame:
    """Rank models by a blend of weighted F1 and weighted ROC AUC, breaking ties by name.

    A model's AUC is set to 0 unless every rating occurs among its true labels. ``predictions`` is
    read twice, so stage it first if it is expensive to compute.
    """
    f1 = class_scores(predictions).selectExpr("model_name", "support", "f1")
    auc = compute_roc_auc(predictions).select("model_name", "positives", "roc_auc")
    weighted_auc = try_divide(
        F.sum(col("roc_auc") * col("positives")), F.sum("positives")
    )
    has_all_ratings = count("roc_auc") == len(RATINGS)
    scores = (
        f1.unionByName(auc, allowMissingColumns=True)
        .groupBy("model_name")
        .agg(
            F.sum("support").alias("case_count"),
            expr("sum(f1 * support) / sum(support) AS weighted_f1"),
            when(has_all_ratings, weighted_auc).otherwise(0.0).alias("weighted_auc"),
        )
        .withColumn(
            "final_score",
            F1_WEIGHT * col("weighted_f1") + AUC_WEIGHT * col("weighted_auc"),
        )
    )
    # Summation order is non-deterministic, so round to stop floating-point error breaking ties.
    by_score = Window.orderBy(F.round("final_score", 13).desc(), "model_name")
    ranked = scores.withColumn("model_rank", row_number().over(by_score))
    return ranked.withColumn("is_best", col("model_rank") == 1)


def _expand_one_vs_rest(predictions: DataFrame, per: Sequence[str]) -> DataFrame:
    exploded = predictions.select(
        *per, "label", posexplode_outer("probabilities").alias("rating", "probability")
    )
    return exploded.withColumn("positive", col("label") == col("rating"))


def _count_by_level(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count positives and negatives per ``level``; each tied pair adds 0.5 to ``wins``."""
    counts = predictions.groupBy(*group_cols, "level").agg(
        expr("count_if(positive) AS positives"),
        expr("count_if(NOT positive) AS negatives"),
    )
    return counts.withColumn("wins", col("positives") / 2 * col("negatives"))


def _merge_ranges(ranges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge each group's ranges, adding pairs of a positive and a lower negative to ``wins``."""
    preceding = (
        Window.partitionBy(*group_cols)
        .orderBy("level")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("below", zeroifnull(F.sum("negatives").over(preceding)))
        .groupBy(*group_cols)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            expr("sum(wins + double(positives) * below) AS wins"),
        )
    )
