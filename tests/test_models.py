"""Tests for models and sketches, using synthetic data with known ground truth."""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.models import media_mix as mix
from martwright.models.ad_performance import ad_segments, estimate_spend_elasticity
from martwright.models.markov import markov_attribution
from martwright.models.media_mix import fit_media_mix
from martwright.models.scoring import with_predicted_probability
from martwright.plans.lookups import Mappings
from martwright.plans.markets import build_country_markets
from martwright.reports import reach
from tests.support.checks import roc_auc
from tests.support.expected import reference_removal_effects
from tests.support.inputs import at, make_df
from tests.support.rows import (
    Rows,
    assert_same_rows,
    collect_rows,
    collect_sorted_tuples,
)

AD_SPEND_SCHEMA = """
    ad_id string, campaign_id string, currency_iso_code string, ad_spend_time timestamp_ntz,
    spend_amt decimal(28,10), impression_qty bigint, click_qty bigint
"""
SOURCE_SPEND_SCHEMA = "media_source string, country_iso_code string, ad_spend_time timestamp_ntz, spend_usd double"
ORDERS_SCHEMA = "order_status string, order_country string, order_created_at timestamp_ntz, order_converted_amt double"
JOURNEY_STEPS_SCHEMA = "user_id string, visit struct<place int, media_source string>, previous_source string, converted boolean"


def _make_journey_steps_df(spark, journeys: Rows):
    steps = [
        (
            str(user_id),
            {"place": position, "media_source": source},
            previous_source,
            row["converted"],
        )
        for user_id, row in enumerate(journeys)
        for position, (previous_source, source) in enumerate(
            pairwise([None, *row["journey"]])
        )
    ]
    return make_df(spark, JOURNEY_STEPS_SCHEMA, steps)


@pytest.mark.parametrize(
    ("block_states", "conversion_rate"), [(10, 0.4), (2, 0.4), (10, 0.0)]
)
def test_removal_effects_match_reference_implementation(
    spark, block_states, conversion_rate
):
    rng = random.Random(5)
    journeys = [
        {
            "journey": [
                source
                for source, _ in groupby(rng.choices("abcde", k=rng.randint(1, 3)))
            ],
            "converted": rng.random() < conversion_rate,
        }
        for _ in range(40)
    ]
    assert_same_rows(
        collect_rows(
            markov_attribution(_make_journey_steps_df(spark, journeys), block_states)
        ),
        reference_removal_effects(journeys),
    )


def test_removal_effects_match_direct_solution_for_large_sparse_chain(spark):
    rng, num_sources = random.Random(6), 2000
    paths = [
        [first, rng.randrange(num_sources), rng.randrange(10)][: rng.randint(2, 3)]
        for first in range(num_sources)
    ] * 2
    journeys = [
        {
            "journey": [str(key) for key, _ in groupby(path)],
            "converted": rng.random() < 0.3,
        }
        for path in paths
    ]
    start = num_sources
    conversion = num_sources + 1
    no_conversion = num_sources + 2
    transitions = np.zeros((num_sources + 3, num_sources + 3))
    for row in journeys:
        states = [
            start,
            *map(int, row["journey"]),
            conversion if row["converted"] else no_conversion,
        ]
        np.add.at(transitions, (states[:-1], states[1:]), 1)
    visits = np.linalg.inv(
        np.eye(len(transitions))
        - transitions / np.maximum(transitions.sum(axis=1, keepdims=True), 1)
    )
    expected = (
        visits[start]
        / visits.diagonal()
        * visits[:, conversion]
        / visits[start, conversion]
    )

    actual = dict(
        collect_sorted_tuples(
            markov_attribution(_make_journey_steps_df(spark, journeys)),
            "media_source",
            "removal_effect",
        )
    )
    assert [actual[str(source)] for source in range(num_sources)] == pytest.approx(
        expected[:num_sources], rel=1e-9, abs=1e-14
    )


def test_scoring_learns_probabilities_and_gives_unseen_categories_an_intermediate_score(
    spark,
):
    rng = random.Random(2)
    probabilities = {"good": 0.6, "poor": 0.1}

    def generate_samples(num_samples: int) -> list[tuple]:
        return [
            (source, rng.random() < probabilities[source])
            for source in rng.choices(list(probabilities), k=num_samples)
        ]

    schema = "source string, bought boolean"
    holdout_df = make_df(
        spark, schema, [*generate_samples(500), ("unseen", True), (None, False)]
    )
    scored_rows = collect_rows(
        with_predicted_probability(
            holdout_df,
            make_df(spark, schema, generate_samples(2000)),
            ["source"],
            "bought",
            "score",
        )
    )
    scores = {row["source"]: row["score"] for row in scored_rows}
    assert {source: scores[source] for source in probabilities} == pytest.approx(
        probabilities, abs=0.05
    )
    assert scores["poor"] < scores["unseen"] == scores[None] < scores["good"]
    assert roc_auc(scored_rows, "score", "bought") > 0.7


@pytest.mark.parametrize("groups", [1, 2, 4])
def test_clustering_recovers_well_separated_groups_of_ads(spark, groups):
    ads = [
        (
            str(ad_id),
            "c",
            "USD",
            at("03-01"),
            Decimal(10),
            10**6,
            10 ** (ad_id % groups),
        )
        for ad_id in range(20)
    ]
    segments = dict(
        collect_sorted_tuples(
            ad_segments(make_df(spark, AD_SPEND_SCHEMA, ads)), "ad_id", "segment"
        )
    )
    assert segments == {str(ad_id): ad_id % groups for ad_id in range(20)}


def test_elasticity_recovers_a_power_law(spark):
    daily_spend = [
        ("a", "c", None, at(f"03-{day:02}"), Decimal(day**2), 1, 3 * day)
        for day in range(1, 11)
    ]
    (fit,) = collect_rows(
        estimate_spend_elasticity(make_df(spark, AD_SPEND_SCHEMA, daily_spend))
    )
    assert (fit["elasticity"], fit["intercept"], fit["r_squared"]) == pytest.approx(
        (0.5, math.log(3), 1)
    )
    assert estimate_spend_elasticity(
        make_df(spark, AD_SPEND_SCHEMA, daily_spend[1:])
    ).isEmpty()


def _run_media_mix(spark, spend: list[tuple], orders: list[tuple]) -> Rows:
    result_df = fit_media_mix(
        *build_country_markets(
            make_df(spark, SOURCE_SPEND_SCHEMA, spend),
            make_df(spark, ORDERS_SCHEMA, orders),
        )
    )
    return sorted(collect_rows(result_df), key=lambda row: row["media_source"])


@pytest.mark.parametrize(
    "sizes",
    [{"US": 10.0, "DE": 3.0, "MX": 1.0}, {None: 1.0}],
    ids=["countries", "no country"],
)
def test_media_mix_identifies_effective_source_and_its_carryover(spark, sizes):
    rng = random.Random(3)
    spend = []
    orders = []
    true_incremental_usd = 0.0
    for country, size in sizes.items():
        adstock = 0.0
        for day_offset in range(120):
            # Spend is paused on some days; the adstock keeps decaying during the pause.
            day, is_paused = at("03-01") + timedelta(day_offset), day_offset % 10 > 6
            effective, ineffective = (
                0 if is_paused else size * rng.uniform(0, 200) for _ in range(2)
            )
            adstock = 0.6 * adstock + 0.4 * effective
            effect = 2 * adstock / (1 + adstock / (300 * size))
            true_incremental_usd += effect
            spend += (
                []
                if is_paused
                else [
                    ("working", country, day, effective),
                    ("idle", country, day, ineffective),
                ]
            )
            orders.append(
                ("approved", country, day, 500 * size + effect + rng.gauss(0, 2 * size))
            )

    spend.append(("idle", "US", datetime(1970, 1, 1), 1.0))
    ineffective, effective = _run_media_mix(spark, spend, orders)
    assert float(effective["incremental_usd"]) == pytest.approx(
        true_incremental_usd, rel=0.15
    )
    assert (effective["carry_over"], ineffective["roas"]) == pytest.approx(
        (0.6, 0), abs=0.05
    )
    assert effective["held_out_r_squared"] > 0.9
    assert effective["proposed_spend_usd"] > effective["spend_usd"]


def test_media_mix_estimates_all_100_sources_and_does_not_reallocate_budget_on_noise(
    spark,
):
    rng = random.Random(4)
    days = [at("03-01") + timedelta(day_offset) for day_offset in range(80)]
    spend = [
        (str(source), str(source % 20), day, rng.uniform(1, 99))
        for source in range(100)
        for day in days
    ]
    orders = [
        ("approved", str(market), day, rng.uniform(0, 999))
        for market in range(20)
        for day in days
    ]
    result = _run_media_mix(spark, spend, orders)
    assert len(result) == 100
    assert all(
        abs(row["proposed_spend_usd"] / row["spend_usd"] - 1) < 0.03 for row in result
    )


def test_media_mix_row_compression_preserves_gram_matrices(spark):
    rng = random.Random(5)
    days = [at("03-01").date() + timedelta(day_offset) for day_offset in range(90)]
    # One market has no ad spend, one has no revenue and one has only holdout days.
    days_by_market = {"US": days, None: days[::2], "unbought": days, "new": days[80:]}
    spend_series = [
        ("US", 0),
        ("US", 2),
        (None, 1),
        (None, 2),
        ("new", 0),
        ("unknown", 3),
    ]
    observations_df = make_df(
        spark,
        "market string, day date, is_held_out boolean, scale double, level double, label double, trend double",
        [
            (market, day, day > days[70], *(rng.random() for _ in range(4)))
            for market in days_by_market
            for day in days_by_market[market]
        ],
    )
    adstock_df = make_df(
        spark,
        "market string, source_number bigint, day date, typical double, carried array<double>",
        [
            (*series, day, 1.0 + series[1], [rng.random() for _ in range(4)])
            for series in spend_series
            for day in days
        ],
    )
    candidates = [
        mix._NO_SPEND_BASELINE,
        mix._Hyperparameters(0.3, 3.0, 0.001),
        mix._Hyperparameters(0.8, 1.0, 1.0),
    ]

    def compute_gram_matrices(rows: list) -> np.ndarray:
        gram_matrices = np.zeros((3, 2, 42, 42))
        for row in rows:
            values = np.r_[row.features.toArray(), row.label, row.energy, 1]
            gram_matrices[row.candidate, int(row.is_held_out)] += row.weight * np.outer(
                values, values
            )
        return gram_matrices

    compressed_rows, sparse_rows = (
        build_rows(adstock_df, observations_df, candidates, 4).collect()
        for build_rows in (mix._build_compressed_rows, mix._build_sparse_rows)
    )
    assert (len(compressed_rows), len(sparse_rows)) == (3 * 2 * 30, 3 * 235)
    np.testing.assert_allclose(
        compute_gram_matrices(compressed_rows),
        compute_gram_matrices(sparse_rows),
        rtol=1e-9,
        atol=1e-10,
    )


def test_days_without_orders_are_zero_filled_only_within_order_date_range(spark):
    spend_df = make_df(
        spark,
        SOURCE_SPEND_SCHEMA,
        [("feed", "US", at(day), 1.0) for day in ("02-27", "03-02", "08-01")],
    )
    orders_df = make_df(
        spark,
        ORDERS_SCHEMA,
        [("approved", None, at(day), 5.0) for day in ("03-01", "03-04")],
    )
    _, revenue_df = build_country_markets(spend_df, orders_df)
    assert [
        (market, day.day, usd) for market, day, usd in collect_sorted_tuples(revenue_df)
    ] == [
        *(("US", day, 0) for day in (1, 2, 3, 4)),
        *((None, day, usd) for day, usd in enumerate((5, 0, 0, 5), start=1)),
    ]


def test_sketches_stay_accurate_at_high_cardinality(spark):
    touches_df = spark.range(600_000).selectExpr(
        "CAST(if(id < 300000, id, id - 100000) AS string) AS user_id",
        "if(id < 300000, 'a', 'b') AS media_source",
        "timestampadd(DAY, id % 3, TIMESTAMP_NTZ '2025-03-01') AS event_time",
    )
    mappings = Mappings(
        make_df(
            spark,
            "ref_mappings",
            [(1, "paid_source", "a", "true"), (2, "paid_source", "b", "true")],
        )
    )
    (overlap,) = collect_sorted_tuples(
        reach.estimate_audience_overlap(touches_df, mappings),
        "approx_union",
        "approx_shared",
    )
    assert overlap == pytest.approx((500_000, 100_000), rel=0.03)

    rolling_reach_df = reach.estimate_rolling_reach(
        reach.daily_audiences(touches_df)
    ).filter("media_source = 'a'")
    weekly_reach = [
        users
        for _, users in collect_sorted_tuples(
            rolling_reach_df, "activity_date", "approx_users_7d"
        )
    ]
    assert weekly_reach == pytest.approx([100_000, 200_000, 300_000], rel=0.03)


def test_reach_estimate_is_unaffected_by_duplicates_and_partitioning(spark):
    payload = F.struct(
        F.lit("c").alias("campaign_id"), F.col("id").cast("string").alias("user_id")
    )
    events_df = spark.range(50_000).select(
        F.lit("0").alias("event_time"), payload.alias("event_data")
    )
    baseline = collect_sorted_tuples(
        reach.estimate_campaign_reach(events_df), "approx_visitors"
    )
    assert baseline[0][0] == pytest.approx(50_000, rel=0.05)
    assert (
        collect_sorted_tuples(
            reach.estimate_campaign_reach(events_df.union(events_df).repartition(5)),
            "approx_visitors",
        )
        == baseline
    )


def test_heavy_hitter_ips_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    ip_expr = "CASE WHEN id % 490 = 0 THEN 'heavy' WHEN id % 1010 = 1 THEN 'light' ELSE CAST(id AS string) END"
    events_df = spark.range(490_000).selectExpr(
        f"named_struct('ip', {ip_expr}) AS event_data"
    )
    ((ip, event_count, total_events),) = collect_sorted_tuples(
        reach.find_heavy_hitter_ips(events_df)
    )
    assert (ip, total_events) == ("heavy", 490_000)
    assert event_count == pytest.approx(1000, abs=100)
