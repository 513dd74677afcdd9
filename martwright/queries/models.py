"""Queries that fit statistical and machine learning models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.jobs.stored_marts import open_marts
from martwright.models import ad_performance, markov, scoring
from martwright.models.media_mix import fit_media_mix
from martwright.plans.markets import build_country_markets, build_trial_markets
from martwright.queries import marketing
from martwright.reports.campaigns import with_spend_usd
from martwright.reports.journeys import build_journey_steps
from martwright.sources.inputs import Inputs


def markov_attribution(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Attribute conversions to traffic sources by their Markov chain removal effect."""
    marts = open_marts(spark, folder, warehouse)
    return markov.markov_attribution(
        build_journey_steps(marts.visits(), marts.marketing_orders())
    )


def purchase_propensity(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    score_from: date = date(2025, 4, 1),
) -> DataFrame:
    """Train a model on first visits to predict a purchase within a week, and score later users."""
    return scoring.purchase_propensity(
        marketing.user_acquisition(spark, folder, warehouse), score_from
    )


def refund_risk(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    score_from: date = date(2025, 4, 8),
) -> DataFrame:
    """Train a model on approved orders to predict refunds, and score later orders."""
    return scoring.refund_risk(
        open_marts(spark, folder, warehouse).marketing_orders(), score_from
    )


def customer_value_forecast(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    score_from: date = date(2025, 4, 1),
) -> DataFrame:
    """Predict revenue in each customer's first two weeks from their first order."""
    return scoring.forecast_customer_value(
        open_marts(spark, folder, warehouse).marketing_orders(), score_from
    )


def ad_segments(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Cluster ads into four segments by click-through rate and cost per impression."""
    return ad_performance.ad_segments(open_marts(spark, folder, warehouse).ad_spend())


def spend_elasticity(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate the elasticity of clicks to daily spend for each campaign, to identify diminishing returns."""
    return ad_performance.estimate_spend_elasticity(
        open_marts(spark, folder, warehouse).ad_spend()
    )


def media_mix_model(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate incremental revenue per ad source, with adstock and saturation, and recommend a budget allocation."""
    marts = open_marts(spark, folder, warehouse)
    return fit_media_mix(
        *build_country_markets(
            with_spend_usd(marts.ad_spend(), marts.rates), marts.marketing_orders()
        )
    )


def budget_trial_media_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the media mix model to regional budget experiments, where each source's spend varies independently."""
    read_input = Inputs(spark, folder).read
    return fit_media_mix(
        *build_trial_markets(read_input("market_spend"), read_input("market_revenue"))
    )
