"""A media mix model that estimates each ad source's incremental revenue without user-level tracking.

A market's daily revenue is the sum of its baseline, a trend and weekly seasonality shared by all markets,
and a multiple of each source's *saturated adstock* in that market: spend carried over from earlier days,
passed through a saturation curve. The form follows Jin et al., "Bayesian methods for media mix modeling with carryover
and shape effects" (2017). It is fitted with Spark's distributed ridge regression on sparse rows, which supports any
number of sources, and hyperparameters are selected on a holdout set of the most recent days.
Unless there are too many sources, the rows are first compressed into a small, equivalent least-squares problem.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.money import cents, safe_divide
from martwright.models.moments import compress_by_moments
from martwright.operators.joins import null_safe_join, union_all
from martwright.operators.sequences import with_running_aggregates, total
from martwright.sources.scratch import materialize, release_materialized

# The fraction of a day's effect that carries over to the next day.
ADSTOCK_RATES = (0.0, 0.3, 0.6, 0.8)
# The spend, in multiples of median daily spend, at which a dollar has half its unsaturated effect.
HALF_SATURATIONS = (1.0, 3.0, 10.0)
# How strongly per-source returns shrink toward the pooled return, which stabilises estimates for small sources.
POOLING_STRENGTHS = (0.001, 1.0)
# Allowed budgets, as multiples of current spend; extrapolation beyond this range is unreliable.
BUDGET_LEVEL_STEP = 0.05
BUDGET_LEVELS = tuple(step * BUDGET_LEVEL_STEP for step in range(10, 41))

_HOLDOUT_FRACTION = 0.2
_RIDGE_PENALTY = 1e-5
# Feature layout per candidate: trend, seven weekdays, total saturated adstock, then one feature per source.
_TREND, _ALL_SOURCES, _FIRST_SOURCE = 0, 8, 9
# Compressed rows are dense, so above this many sources the model is fitted directly on sparse rows.
_MAX_COMPRESSED_SOURCES = 200


class _Hyperparameters(NamedTuple):
    """Adstock, saturation and pooling settings. If ``pooling`` is None, spend is excluded from the model."""

    carry_over: float
    half_saturation: float
    pooling: float | None


_NO_SPEND_BASELINE = _Hyperparameters(ADSTOCK_RATES[0], HALF_SATURATIONS[0], None)


def fit_media_mix(spend: DataFrame, revenue: DataFrame) -> DataFrame:
    """Estimate each source's incremental revenue and reallocate the same total budget to increase expected revenue.

    ``spend`` has ``market``, ``day``, ``media_source`` and ``spend``; only positive amounts are used. ``revenue`` has
    one row per ``market`` and ``day`` with known ``revenue``, including zeros. A null market or source is
    treated as a regular key. The shift toward the optimal allocation is scaled by the holdout R-squared due to spend.
    """
    revenue = materialize(revenue)
    adstock = materialize(_compute_adstock(spend, revenue))
    sources = materialize(_index_sources(adstock.select("media_source").distinct()))
    adstock = null_safe_join(adstock, sources, ["media_source"])
    params, returns, r_squared = _fit_best_model(
        adstock, materialize(_build_observations(revenue)), sources.count()
    )

    returns_table = pa.table(
        {"source_number": np.arange(len(returns)), "unsaturated_return": returns}
    )
    curves = _compute_response_curves(
        adstock, adstock.sparkSession.createDataFrame(returns_table), params
    )
    return _recommend_budgets(materialize(curves), trust=r_squared or 0.0).withColumns(
        {
            "carry_over": F.lit(params.carry_over),
            "half_saturation": F.lit(params.half_saturation),
            "held_out_r_squared": F.lit(r_squared).cast("double"),
        }
    )


def _compute_adstock(spend: DataFrame, revenue: DataFrame) -> DataFrame:
    """Compute adstock (``carried``) at each rate, per source and market, for every day with spend or known revenue."""
    series_key = ["media_source", "market"]
    daily_spend = (
        spend.filter("spend > 0")
        .groupBy(*series_key, "day")
        .agg(F.sum("spend").cast("double").alias("spend"))
    )
    # The collected lists are bounded: at most one entry per calendar day.
    spend_history = daily_spend.groupBy(*series_key).agg(
        F.map_from_entries(F.collect_list(F.struct("day", "spend"))).alias("spent"),
        F.median("spend").alias("typical"),
    )
    revenue_days = revenue.groupBy("market").agg(F.collect_list("day").alias("known"))
    days = F.array_sort(
        F.array_union(F.map_keys("spent"), F.coalesce("known", F.array()))
    )

    def get_spend(day: Column) -> Column:
        return F.coalesce(F.try_element_at("spent", day), F.lit(0.0))

    def build_adstock_series(rate: float) -> Column:
        def append_day(acc: Column, step: Column) -> Column:
            decayed = F.coalesce(
                F.try_element_at(acc, F.lit(-1)) * F.pow(rate, step["gap"]), F.lit(0.0)
            )
            return F.concat(acc, F.array(decayed + (1 - rate) * step["spend"]))

        return F.aggregate("steps", F.array().cast("array<double>"), append_day)

    def build_step(day: Column, index: Column) -> Column:
        gap_days = F.datediff(day, F.get("days", index - 1))
        return F.struct(
            day.alias("day"), gap_days.alias("gap"), get_spend(day).alias("spend")
        )

    series = null_safe_join(spend_history, revenue_days, ["market"], "left").withColumn(
        "days", days
    )
    series = series.withColumn("steps", F.transform("days", build_step))
    adstock_columns = {
        f"carried_{index}": build_adstock_series(rate)
        for index, rate in enumerate(ADSTOCK_RATES)
    }
    exploded = series.withColumns(adstock_columns).select(
        *series_key, "typical", F.inline(F.arrays_zip("steps", *adstock_columns))
    )
    return exploded.select(
        *series_key,
        "typical",
        "steps.day",
        "steps.spend",
        F.array(*adstock_columns).alias("carried"),
    )


def _index_sources(sources: DataFrame) -> DataFrame:
    hashed = sources.withColumn("draw", F.hash("media_source"))
    preceding_count = {"source_number": total(F.lit(1))}
    indexed = with_running_aggregates(
        hashed, [], ["draw", "media_source"], F.shiftright("draw", 20), preceding_count
    )
    return indexed.fillna(0, ["source_number"]).drop("draw")


def _build_observations(revenue: DataFrame) -> DataFrame:
    """Centre revenue and trend on each market's training means to remove the market baselines.

    Noise grows with a market's revenue, so larger markets are down-weighted with a smaller ``scale``.
    """
    epoch_day = F.unix_date("day")
    last_training_day = (
        revenue.select("day")
        .distinct()
        .agg(F.percentile(epoch_day, 1 - _HOLDOUT_FRACTION))
        .scalar()
    )
    with_holdout_flag = revenue.withColumn("is_held_out", epoch_day > last_training_day)
    revenue_level = F.avg(F.abs("revenue")).over(Window.partitionBy("market"))
    scale = 1 / F.sqrt(
        F.greatest(
            revenue_level,
            revenue.agg(F.avg(F.abs("revenue")) / 10).scalar(),
            F.lit(0.01),
        )
    )
    return with_holdout_flag.select(
        "market",
        "day",
        "is_held_out",
        scale.alias("scale"),
        (scale * revenue_level).alias("level"),
        (scale * _demean(F.col("revenue"), "market")).alias("label"),
        (scale * revenue_level * _demean(epoch_day, "market")).alias("trend"),
    )


def _demean(value: Column, *series_key: str) -> Column:
    """Subtract the series' training mean, falling back to its overall mean if it has no training days."""
    window = Window.partitionBy(*series_key)
    return value - F.coalesce(
        F.avg(F.when(~F.col("is_held_out"), value)).over(window),
        F.avg(value).over(window),
    )


def _saturated_adstock(params: _Hyperparameters, budget_level: float = 1.0) -> Column:
    adstock = F.col("carried")[ADSTOCK_RATES.index(params.carry_over)] * budget_level
    return adstock / (1 + adstock / (params.half_saturation * F.col("typical")))


def _fit_best_model(
    carried: DataFrame, observed: DataFrame, sources: int
) -> tuple[_Hyperparameters, np.ndarray, float | None]:
    """Return the best hyperparameters, each source's return on saturated adstock, and the holdout R-squared due to spend."""
    required_conditions = ("is_held_out", "NOT is_held_out AND label <> 0")
    if not sources or any(
        observed.filter(condition).isEmpty() for condition in required_conditions
    ):
        return _NO_SPEND_BASELINE, np.zeros(sources), None
    candidates = [
        _NO_SPEND_BASELINE,
        *map(
            _Hyperparameters._make,
            product(ADSTOCK_RATES, HALF_SATURATIONS, POOLING_STRENGTHS),
        ),
    ]
    build_rows = (
        _build_compressed_rows
        if sources <= _MAX_COMPRESSED_SOURCES
        else _build_sparse_rows
    )
    rows = build_rows(carried, observed, candidates, sources)
    # Candidates use disjoint feature indices, so a single fit trains all of them.
    predictions = _fit_ridge_regression(rows.filter("NOT is_held_out")).transform(
        rows.filter("is_held_out")
    )
    squared_error = F.col("weight") * F.pow(F.col("label") - F.col("prediction"), 2)
    errors = dict(predictions.groupBy("candidate").agg(F.sum(squared_error)).collect())
    best_index = min(sorted(errors), key=errors.get)

    final_model = _fit_ridge_regression(rows.filter(F.col("candidate") == best_index))
    coefficients = final_model.coefficients.toArray().reshape(len(candidates), -1)[
        best_index
    ]
    release_materialized(rows)
    returns = (
        coefficients[_ALL_SOURCES]
        + _source_feature_scale(candidates[best_index]) * coefficients[_FIRST_SOURCE:]
    )
    return (
        candidates[best_index],
        np.maximum(returns, 0),
        1 - errors[best_index] / errors[0] if errors[0] else None,
    )


def _source_feature_scale(candidate: _Hyperparameters) -> float:
    """Return the factor that scales down per-source features so that the uniform ridge penalty regularises them more."""
    return (_RIDGE_PENALTY / candidate.pooling) ** 0.5 if candidate.pooling else 0.0


def _build_sparse_rows(
    carried: DataFrame,
    observed: DataFrame,
    candidates: Sequence[_Hyperparameters],
    sources: int,
) -> DataFrame:
    """Build one row per observation and ``candidate``, with ``features`` only for sources active in its market."""
    values = (
        (
            F.col("scale")
            * _demean(_saturated_adstock(candidate), "market", "source_number")
            if candidate.pooling
            else F.lit(0.0)
        )
        for candidate in candidates
    )
    media_features = (
        null_safe_join(carried, observed, ["market", "day"])
        .withColumn("values", F.array(*values))
        .groupBy("market", "day")
        .agg(
            F.array_sort(F.collect_list(F.struct("source_number", "values"))).alias(
                "bought"
            )
        )
    )
    rows = null_safe_join(
        observed, media_features, ["market", "day"], "left"
    ).withColumn("bought", F.coalesce("bought", F.array()))
    rows = rows.select(
        "*",
        F.posexplode(F.lit(list(map(_source_feature_scale, candidates)))).alias(
            "candidate", "own_scale"
        ),
    )

    source_features = F.transform(
        "bought", lambda source: source["values"][F.col("candidate")]
    )
    shared_features = F.array(
        "trend",
        "level",
        F.aggregate(source_features, F.lit(0.0), lambda acc, value: acc + value),
    )
    indices = F.concat(
        F.array(F.lit(_TREND), F.dayofweek("day"), F.lit(_ALL_SOURCES)),
        F.transform(
            "bought", lambda source: source["source_number"].cast("int") + _FIRST_SOURCE
        ),
    )
    mean_square = (
        F.aggregate(source_features, F.lit(0.0), lambda acc, value: acc + value * value)
        / sources
    )
    values = F.concat(
        shared_features,
        F.transform(source_features, lambda value: value * F.col("own_scale")),
    )
    return _assemble_features(
        rows.withColumns({"energy": mean_square, "weight": F.lit(1.0)}),
        indices,
        values,
        len(candidates),
        sources,
    )


def _build_compressed_rows(
    carried: DataFrame,
    observed: DataFrame,
    candidates: Sequence[_Hyperparameters],
    sources: int,
) -> DataFrame:
    """Build weighted rows with the same squared loss as ``_build_sparse_rows``, in a size independent of the market count."""
    observations = observed.withColumn("weekday", F.dayofweek("day"))
    series = carried.select("market", "day", "source_number", "typical", "carried")
    market_rows = union_all(observations, series).withColumn("day", F.unix_date("day"))
    num_features = _FIRST_SOURCE + sources
    build_design = partial(_build_market_design, candidates=candidates, sources=sources)
    points = compress_by_moments(
        market_rows,
        "market",
        ["source_number", "day"],
        build_design,
        2 * len(candidates),
        num_features + 2,
    )
    rows = points.withColumns(
        {
            "candidate": F.col("sample") % len(candidates),
            "is_held_out": F.col("sample") >= len(candidates),
            "label": F.col("point")[num_features],
            "energy": F.col("point")[num_features + 1],
        }
    )
    return _assemble_features(
        rows,
        F.sequence(F.lit(0), F.lit(num_features - 1)),
        F.slice("point", 1, num_features),
        len(candidates),
        sources,
    )


def _build_market_design(
    market: pa.Table, candidates: Sequence[_Hyperparameters], sources: int
) -> Iterator[tuple]:
    """Yield a market's training and holdout design matrices, with each candidate's features, label and ``energy``.

    The input must list the market's observations first, then each active source's series, all sorted by day.
    """
    num_days = market["source_number"].null_count
    if not num_days:
        return
    observations = market.slice(0, num_days)
    series = market.slice(num_days)
    day, weekday, is_held_out, scale, level, label, trend = (
        observations[name].to_numpy()
        for name in (
            "day",
            "weekday",
            "is_held_out",
            "scale",
            "level",
            "label",
            "trend",
        )
    )
    source_indices = series["source_number"].to_numpy().astype(np.int64)
    active_sources = np.unique(source_indices)
    # Every series has a row for each of its market's days; look up the row indices by day and source.
    row_indices = np.searchsorted(
        (source_indices << 32) + series["day"].to_numpy(),
        (active_sources << 32) + day[:, None],
    )
    median_spend = series["typical"].to_numpy()[row_indices]
    adstock_by_rate = (
        series["carried"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(ADSTOCK_RATES))[row_indices]
    )
    centring_mask = is_held_out if is_held_out.all() else ~is_held_out

    num_features = _FIRST_SOURCE + sources
    column_indices = np.r_[
        :_FIRST_SOURCE, _FIRST_SOURCE + active_sources, num_features, num_features + 1
    ]
    values = np.zeros((len(candidates), num_days, len(column_indices)))
    values[:, :, _TREND], values[:, np.arange(num_days), weekday], values[:, :, -2] = (
        trend,
        level,
        label,
    )
    for matrix, candidate in zip(values, candidates):
        if candidate.pooling:
            adstock = adstock_by_rate[:, :, ADSTOCK_RATES.index(candidate.carry_over)]
            saturated = adstock / (
                1 + adstock / (candidate.half_saturation * median_spend)
            )
            source_features = scale[:, None] * (
                saturated - saturated[centring_mask].mean(axis=0)
            )
            matrix[:, _ALL_SOURCES] = source_features.sum(axis=1)
            matrix[:, _FIRST_SOURCE:-2] = source_features * _source_feature_scale(
                candidate
            )
            matrix[:, -1] = (source_features * source_features).sum(axis=1) / sources
    yield np.arange(len(candidates)), column_indices, values[:, ~is_held_out]
    yield np.arange(len(candidates)) + len(candidates), column_indices, values[
        :, is_held_out
    ]


def _assemble_features(
    rows: DataFrame, indices: Column, values: Column, candidates: int, sources: int
) -> DataFrame:
    """Assemble a sparse ``features`` vector in which each candidate has its own contiguous index range."""
    num_features = _FIRST_SOURCE + sources
    vector = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(num_features * candidates).alias("size"),
        F.transform(
            indices, lambda index: F.col("candidate") * num_features + index
        ).alias("indices"),
        values.alias("values"),
    )
    assembled = rows.select(
        "candidate",
        "is_held_out",
        "label",
        "energy",
        "weight",
        vector.alias("features"),
    )
    # The struct matches Spark's storage format for sparse vectors, so it can be read back as a VectorUDT.
    return materialize(
        assembled,
        read_as=assembled.drop("features").schema.add("features", VectorUDT()),
    )


def _fit_ridge_regression(rows: DataFrame) -> LinearRegressionModel:
    """Fit weighted ridge regression, scaling the penalty by the mean square of the source features (``energy``)."""
    weight, label = F.col("weight"), F.col("label")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    # Spark divides regParam by the label's standard deviation; use the same estimator to cancel that out.
    variance = (weighted_mean(label * label) - weighted_mean(label) ** 2) / (
        1 - weighted_mean(weight) / F.sum(weight)
    )
    stats = rows.agg(
        weighted_mean(F.col("energy")), F.count_distinct("candidate"), F.sqrt(variance)
    )
    mean_square, num_candidates, label_stddev = stats.first()
    reg_param = _RIDGE_PENALTY * mean_square / num_candidates * label_stddev
    return LinearRegression(
        solver="l-bfgs",
        regParam=reg_param,
        fitIntercept=False,
        standardization=False,
        weightCol="weight",
    ).fit(rows)


def _compute_response_curves(
    carried: DataFrame, returns: DataFrame, params: _Hyperparameters
) -> DataFrame:
    """Compute each source's total ``spend`` and its predicted ``revenues`` at each budget level."""
    saturated_totals = F.array(
        *(F.sum(_saturated_adstock(params, level)) for level in BUDGET_LEVELS)
    )
    by_source = carried.groupBy("media_source", "source_number")
    curves = by_source.agg(
        F.sum("spend").alias("spend"), saturated_totals.alias("sums")
    )
    revenues = F.transform(
        "sums", lambda saturated_total: saturated_total * F.col("unsaturated_return")
    )
    return curves.join(returns, "source_number").select(
        "media_source", "spend", revenues.alias("revenues")
    )


def _recommend_budgets(curves: DataFrame, trust: float) -> DataFrame:
    spend = F.col("spend")
    revenues = F.col("revenues")
    current_index = BUDGET_LEVELS.index(1.0)
    proposed_spend = spend + trust * (F.col("best_spend") - spend)
    grid_position = (proposed_spend / spend - BUDGET_LEVELS[0]) / BUDGET_LEVEL_STEP
    lower_index = F.least(grid_position.cast("int"), F.lit(len(BUDGET_LEVELS) - 2))
    expected_revenue = revenues[lower_index] + (grid_position - lower_index) * (
        revenues[lower_index + 1] - revenues[lower_index]
    )
    return null_safe_join(curves, _optimize_budgets(curves), ["media_source"]).select(
        "media_source",
        cents(spend).alias("spend_usd"),
        cents(revenues[current_index]).alias("incremental_usd"),
        safe_divide(revenues[current_index], spend).alias("roas"),
        safe_divide(
            revenues[current_index + 1] - revenues[current_index],
            spend * BUDGET_LEVEL_STEP,
        ).alias("marginal_roas"),
        cents(proposed_spend).alias("proposed_spend_usd"),
        safe_divide(proposed_spend, curves.agg(F.sum("spend")).scalar()).alias(
            "proposed_share"
        ),
        cents(expected_revenue).alias("proposed_incremental_usd"),
    )


def _optimize_budgets(curves: DataFrame) -> DataFrame:
    """Greedily fund increments above the minimum budget by marginal return, which is optimal for concave curves.

    Ties go to the lower budget level, which avoids reallocating budget for no gain.
    """
    cost = F.col("spend") * BUDGET_LEVEL_STEP
    level = F.col("level")
    increments = curves.withColumn(
        "level", F.explode(F.sequence(F.lit(1), F.lit(len(BUDGET_LEVELS) - 1)))
    )
    increments = increments.withColumn(
        "loss", (F.col("revenues")[level - 1] - F.col("revenues")[level]) / cost
    ).drop("revenues")
    bucket = F.floor(1000 * F.atan("loss"))
    ranked = with_running_aggregates(
        increments,
        [],
        ["loss", "level", "media_source"],
        bucket,
        before={"ahead": total(cost)},
    )

    available_budget = curves.agg(F.sum("spend") * (1 - BUDGET_LEVELS[0])).scalar()
    funded = F.least(
        cost, F.greatest(available_budget - F.coalesce("ahead", F.lit(0.0)), F.lit(0.0))
    )
    best_spend = F.max("spend") * BUDGET_LEVELS[0] + F.sum("funded")
    return (
        ranked.withColumn("funded", funded)
        .groupBy("media_source")
        .agg(best_spend.alias("best_spend"))
    )
