"""Predict late returns with an empirical Bayes model fitted using only aggregations.

The baseline is the late-return rate for the loan's terms: its rental duration and starting weekday.
The baseline odds are then multiplied by the customer's odds ratio of observed to expected late returns.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.plans.lookups import truncate_rental_dates, with_due_date
from starmart.runtime import materialize
from starmart.sources.operational import parquet_source

LOAN_TERM_COLUMNS = ["rental_duration", "weekday"]
# Pseudo-count of loans used to smooth the rates of rare loan terms toward the overall rate.
TERMS_PRIOR_LOANS = 20


def _odds(probability: Column) -> Column:
    return probability / (1 - probability)


def _estimate_customer_prior_strength(customer_stats_df: DataFrame) -> float:
    """Estimate the pseudo-count for smoothing customer late rates. It decreases as between-customer variance grows.

    This is the method-of-moments estimate for a beta-binomial model. Each customer's weight saturates so that a
    single very large account cannot dominate the estimate.
    """
    num_loans = F.col("loans")
    expected_rate = F.col("expected_rate")
    dispersion = (F.col("late") - num_loans * expected_rate) ** 2 / (
        num_loans * expected_rate * (1 - expected_rate)
    )
    weight = (num_loans - 1) / (num_loans + TERMS_PRIOR_LOANS)
    correlation_expr = F.sum(weight * (dispersion - 1) / (num_loans - 1)) / F.sum(
        weight
    )
    correlation = (
        customer_stats_df.filter(num_loans > 1).agg(correlation_expr).first()[0] or 0.0
    )
    return 1 / min(max(correlation, 0.001), 0.5) - 1


def predict_lateness(train_df: DataFrame, loans_df: DataFrame) -> DataFrame:
    """Add a ``late_probability`` column to ``loans_df``, fitted on the ``is_late`` labels in ``train_df``."""
    counts_df = train_df.groupBy("customer_id", *LOAN_TERM_COLUMNS).agg(
        F.count("*").alias("loans"), F.count_if("is_late").alias("late")
    )
    counts_df = materialize(counts_df, "outcomes")
    overall_rate = (
        counts_df.agg((F.sum("late") + 1) / (F.sum("loans") + 2)).first()[0] or 0.5
    )
    terms_rate = (F.sum("late") + TERMS_PRIOR_LOANS * overall_rate) / (
        F.sum("loans") + TERMS_PRIOR_LOANS
    )
    rates_df = materialize(
        counts_df.groupBy(*LOAN_TERM_COLUMNS).agg(terms_rate.alias("rate")), "rates"
    )

    customer_stats_df = (
        counts_df.filter(F.col("customer_id").isNotNull())
        .join(rates_df, LOAN_TERM_COLUMNS)
        .groupBy("customer_id")
        .agg(
            F.sum("loans").alias("loans"),
            F.sum("late").alias("late"),
            (F.sum(F.col("loans") * F.col("rate")) / F.sum("loans")).alias(
                "expected_rate"
            ),
        )
    )
    prior_strength = _estimate_customer_prior_strength(customer_stats_df)
    expected_rate = F.col("expected_rate")
    customer_rate = (F.col("late") + prior_strength * expected_rate) / (
        F.col("loans") + prior_strength
    )
    customer_stats_df = customer_stats_df.select(
        "customer_id", (_odds(customer_rate) / _odds(expected_rate)).alias("habit")
    )

    odds = _odds(F.coalesce("rate", F.lit(overall_rate))) * F.coalesce(
        "habit", F.lit(1.0)
    )
    scored_df = lookup_join(
        loans_df.join(rates_df, LOAN_TERM_COLUMNS, "left"),
        customer_stats_df,
        "customer_id",
        "rental_id",
        "left",
        like=loans_df,
    )
    return scored_df.select(
        *loans_df.columns, (odds / (1 + odds)).alias("late_probability")
    )


def late_return_prediction(
    spark: SparkSession, source_dir: str, as_of: date = date(2024, 4, 1)
) -> DataFrame:
    """Return the late-return probability and, if known, the actual outcome for each rental on or after ``as_of``.

    The model is trained only on loans that both started and were returned before that date.
    """
    source = parquet_source(spark, source_dir)
    loans_df = with_due_date(truncate_rental_dates(source), source).withColumns(
        {
            "weekday": F.weekday("rental_date"),
            "is_late": F.col("return_date") > F.col("due_date"),
        }
    )
    is_new = F.col("rental_date") >= as_of
    predictions_df = predict_lateness(
        loans_df.filter(~is_new & (F.col("return_date") < as_of)),
        loans_df.filter(is_new),
    )
    return predictions_df.select("rental_id", "late_probability", "is_late")
