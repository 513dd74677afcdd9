"""Validate the result of any built-in query against any input folder."""

import json
import math
import tomllib
from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from functools import partial
from pathlib import Path

import numpy as np

from tests.support.expected import (
    JSON_COLUMNS,
    to_canonical_json,
    expected_rows,
    read_input_rows,
)
from tests.support.rows import Rows, assert_same_rows

EXPECTED_COLUMNS = tomllib.loads(
    Path(__file__).with_name("columns.toml").read_text(encoding="utf-8")
)

# Columns with implementation-defined values, and the key columns each must map to one-to-one.
_HASH_COLUMN_KEYS = {
    "ad_spend_sk": ("ad_id", "campaign_id", "ad_spend_time", "country_iso_code"),
    "order_sk": ("order_id", "order_status"),
    "ad_sk": ("ad_id", "campaign_id"),
    "user_log_sk": ("event_time", "app_name", "event_name", "user_id"),
}
_HASH_COLUMN_KEYS_BY_QUERY = {
    "bronze_feed_ad_spend": {
        "ad_spend_sk": ("ad_id", "campaign_id", "date_stop", "country")
    },
    "bronze_video_ad_spend": {
        "ad_spend_sk": ("ad_id", "campaign_id", "ad_spend_time", "country_code")
    },
    "fact_user_log": {"insertion_time": None},
    "stream_fact_user_log": {"insertion_time": None},
    "visit_fact_compaction": {"files_before": None},
    "dim_non_paid_source": {"non_paid_source_sk": ("media_source", "placement")},
    "ad_key_fingerprints": {"ad_spend_sk": None, "ad_sk": ("ad_key_text",)},
}
# A row's fingerprint covers every column except these.
_METADATA_COLUMNS = {
    "pulled_at",
    "first_extracted_at",
    "first_fetched_at",
    "is_current",
    "load_number",
    "kind",
}
_METADATA_COLUMNS |= {
    "valid_from",
    "valid_to",
    "is_active",
    "is_test",
    "is_secured",
    "fingerprint",
}


def check_result(name: str, actual: Rows, folder: str) -> None:
    """Assert that the rows are a valid result for the named query."""
    if name in _APPROXIMATE_RESULT_CHECKS:
        _APPROXIMATE_RESULT_CHECKS[name](actual, folder)
        return
    if name == "ad_key_fingerprints":
        key_parts = (
            (row[column] for column in ("ad_sk", "date_stop", "country"))
            for row in actual
        )
        key_strings = [
            "".join("NULL" if part is None else str(part) for part in parts)
            for parts in key_parts
        ]
        _check_one_to_one(key_strings, [row["ad_spend_sk"] for row in actual])
    for column, key in {
        **_HASH_COLUMN_KEYS,
        **_HASH_COLUMN_KEYS_BY_QUERY.get(name, {}),
    }.items():
        if actual and column in actual[0]:
            _check_and_remove_hash(actual, column, key)
    if actual and "fingerprint" in actual[0]:
        _check_and_remove_fingerprint(name, actual)
    expected = expected_rows(name, folder)
    for row in actual + expected:
        for column in JSON_COLUMNS.get(name, ()):
            if row[column] and row[column][0] in "[{":
                row[column] = to_canonical_json(json.loads(row[column]))
    assert_same_rows(actual, expected)


def _check_one_to_one(keys: list, hashes: list) -> None:
    assert len(set(keys)) == len(set(hashes)) == len(set(zip(keys, hashes)))


def _check_and_remove_hash(rows: Rows, column: str, key: Iterable[str] | None) -> None:
    hashes = [row.pop(column) for row in rows]
    assert None not in hashes
    if key:
        _check_one_to_one([tuple(row[name] for name in key) for row in rows], hashes)


def _check_and_remove_fingerprint(name: str, rows: Rows) -> None:
    if name == "bronze_touch_log":
        # The fingerprint hashes the raw event, so it is unique even when the flattened rows are identical.
        assert len({row.pop("fingerprint") for row in rows} - {None}) == len(rows)
    else:
        _check_and_remove_hash(
            rows, "fingerprint", sorted(rows[0].keys() - _METADATA_COLUMNS)
        )


def _pair_rows_by_key(
    actual: Rows, expected: Rows, *key: str
) -> list[tuple[dict, dict]]:
    actual_by_key, expected_by_key = (
        {tuple(row[name] for name in key): row for row in rows}
        for rows in (actual, expected)
    )
    assert len(actual_by_key) == len(actual)
    assert actual_by_key.keys() == expected_by_key.keys()
    return [
        (actual_by_key[row_key], expected_by_key[row_key]) for row_key in actual_by_key
    ]


def _check_approx_counts(pairs: list[tuple[dict, dict]], column: str) -> None:
    errors = [
        (abs(row[f"approx_{column}"] - exact[column]), exact[column])
        for row, exact in pairs
    ]
    assert all(error <= max(0.15 * count, 5) for error, count in errors)
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.95 * len(
        errors
    )


def _check_campaign_reach(actual: Rows, folder: str) -> None:
    exact = expected_rows("exact_campaign_reach", folder)
    _check_approx_counts(
        _pair_rows_by_key(actual, exact, "campaign_id", "visit_week", "deliveries"),
        "visitors",
    )


def _check_rolling_reach(actual: Rows, folder: str) -> None:
    pairs = _pair_rows_by_key(
        actual,
        expected_rows("exact_rolling_reach", folder),
        "media_source",
        "activity_date",
        "touches",
    )
    for days in (1, 7, 28):
        _check_approx_counts(pairs, f"users_{days}d")


def _check_audience_overlap(actual: Rows, folder: str) -> None:
    for row, exact in _pair_rows_by_key(
        actual, expected_rows("exact_audience_overlap", folder), "source_a", "source_b"
    ):
        assert abs(row["approx_union"] - exact["either"]) <= max(
            0.05 * exact["either"], 2
        )
        assert abs(row["approx_shared"] - exact["shared"]) <= max(
            0.02 * exact["either"], 2
        )
        assert 0 <= row["approx_shared"] <= row["approx_union"]


def _check_click_cost_quantiles(actual: Rows, folder: str) -> None:
    exact = expected_rows("sorted_click_costs", folder)
    for row, group in _pair_rows_by_key(
        actual, exact, "country_iso_code", "currency_iso_code"
    ):
        costs, count = group["costs"], len(group["costs"])
        assert row["value_count"] == count
        assert row["p50"] <= row["p90"] <= row["p99"]
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            lower_bound = costs[max(math.floor((quantile - 0.005) * count), 1) - 1]
            upper_bound = costs[
                min(math.ceil((quantile + 0.005) * count) + 1, count) - 1
            ]
            assert lower_bound * (1 - 1e-6) <= row[name] <= upper_bound * (1 + 1e-6)


def _check_heavy_hitter_ips(actual: Rows, folder: str) -> None:
    payloads = (
        row["event_data"] or {} for row in read_input_rows(folder, "touch_events")
    )
    counts = Counter(payload["ip"] for payload in payloads if payload.get("ip"))
    total = counts.total()
    reported_ips = {row["ip"] for row in actual}
    assert len(reported_ips) == len(actual)
    assert reported_ips >= {ip for ip, count in counts.items() if count > 0.002 * total}
    for row in actual:
        assert counts[row["ip"]] >= 0.001 * total
        assert abs(row["approx_rows"] - counts[row["ip"]]) <= max(0.001 * total, 1)
        assert row["total_rows"] == total


def roc_auc(rows: Rows, score_column: str, label_column: str) -> float:
    """Return the ROC AUC: the probability that a positive scores above a negative, with ties counted as half."""
    positives, negatives = (
        np.sort([row[score_column] for row in rows if row[label_column] is label])
        for label in (True, False)
    )
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.sum() / (2 * len(positives) * len(negatives))


def _drop_columns(rows: Rows, *columns: str) -> Rows:
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def _check_purchase_propensity(actual: Rows, folder: str) -> None:
    assert_same_rows(
        _drop_columns(actual, "score"), expected_rows("purchase_outcomes", folder)
    )
    assert all(0 <= row["score"] <= 1 for row in actual)
    if len(actual) >= 1000:
        assert roc_auc(actual, "score", "bought") >= (
            0.62 if len(actual) >= 5000 else 0.55
        )


def _check_refund_risk(actual: Rows, folder: str) -> None:
    assert_same_rows(
        _drop_columns(actual, "risk"), expected_rows("refund_outcomes", folder)
    )
    assert all(0 <= row["risk"] <= 1 for row in actual)
    if len(actual) >= 3000:
        assert roc_auc(actual, "risk", "refunded") >= 0.65


def _check_value_forecast(actual: Rows, folder: str) -> None:
    buyers = expected_rows("early_customer_values", folder)
    scored_buyers = [
        row for row in buyers if row["first_order_at"] >= datetime(2025, 4, 1)
    ]
    assert_same_rows(_drop_columns(actual, "predicted_usd"), scored_buyers)
    assert all(0 <= row["predicted_usd"] < math.inf for row in actual)
    mature_rows = [
        row for row in actual if row["first_order_at"] < datetime(2025, 4, 17)
    ]
    if len(mature_rows) >= 100:
        baseline = np.mean(
            [
                float(row["actual_usd"])
                for row in buyers
                if row["first_order_at"] < datetime(2025, 3, 18)
            ]
        )
        observed, predicted = (
            np.array([float(row[name]) for row in mature_rows])
            for name in ("actual_usd", "predicted_usd")
        )
        assert (
            abs(observed - predicted).mean() <= 0.85 * abs(observed - baseline).mean()
        )


def _check_ad_segments(actual: Rows, folder: str) -> None:
    model_columns = ("segment", "centre_log_ctr", "centre_log_cpm")
    assert_same_rows(
        _drop_columns(actual, *model_columns), expected_rows("ad_performance", folder)
    )
    centroids = {
        (row["centre_log_ctr"], row["centre_log_cpm"]): row["segment"] for row in actual
    }
    assert len(set(centroids.values())) == len(centroids)
    points = [(row["log_ctr"], row["log_cpm"]) for row in actual]
    distances = [
        math.dist(point, (row["centre_log_ctr"], row["centre_log_cpm"]))
        for point, row in zip(points, actual)
    ]
    assert np.allclose(
        distances,
        [min(math.dist(point, centroid) for centroid in centroids) for point in points],
    )
    if len(actual) >= 100:
        assert sorted(centroids.values()) == [0, 1, 2, 3]
        assert np.square(distances).mean() <= 0.33 * np.var(points, axis=0).sum()


def _check_media_mix(spend_statement: str, actual: Rows, folder: str) -> None:
    for row, exact in _pair_rows_by_key(
        actual, expected_rows(spend_statement, folder), "media_source"
    ):
        assert abs(row["spend_usd"] - exact["spend_usd"]) <= 0.01

    def sum_column(column: str) -> float:
        return float(sum(row[column] for row in actual))

    rounding_tolerance = 0.01 * len(actual)
    assert (
        abs(sum_column("proposed_spend_usd") - sum_column("spend_usd"))
        <= rounding_tolerance
    )
    assert (
        sum_column("proposed_incremental_usd")
        >= sum_column("incremental_usd") - rounding_tolerance
    )
    assert all(0 <= row["marginal_roas"] <= row["roas"] for row in actual)


_APPROXIMATE_RESULT_CHECKS = {
    "purchase_propensity": _check_purchase_propensity,
    "refund_risk": _check_refund_risk,
    "customer_value_forecast": _check_value_forecast,
    "ad_segments": _check_ad_segments,
    "media_mix_model": partial(_check_media_mix, "spend_by_source"),
    "budget_trial_media_mix": partial(_check_media_mix, "trial_spend_by_source"),
    "approx_campaign_reach": _check_campaign_reach,
    "approx_rolling_reach": _check_rolling_reach,
    "approx_audience_overlap": _check_audience_overlap,
    "approx_click_cost_quantiles": _check_click_cost_quantiles,
    "approx_heavy_ips": _check_heavy_hitter_ips,
}
