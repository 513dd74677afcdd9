"""Batch-by-batch streaming tests covering arrival orders and failures that a historical replay does not produce."""

from pathlib import Path

from martwright.operators.versions import OPEN_VALID_TO
from martwright.plans.marts import Marts
from martwright.streaming import orders, spend, touches, traffic, users
from martwright.streaming.inbox import Inbox, run_streams
from tests.support.faults import stop_after, stop_while_overwriting
from tests.support.inputs import (
    at,
    make_card_event,
    make_df,
    make_store_event,
    make_subscription_event,
    make_touch_event,
    write_inputs,
)
from tests.support.rows import collect_sorted_tuples


def _make_stream_feeder(warehouse, stream_factory, *lookups):
    """Return a function that writes rows to the inbox and runs the streams until all available data is processed."""
    inbox = Inbox(warehouse.spark, warehouse.path("inbox"))
    streams = stream_factory(inbox, warehouse, *lookups)

    def run_batch(**inputs: list[dict]) -> None:
        for name, rows in inputs.items():
            inbox.deliver(name, make_df(warehouse.spark, name, rows))
        run_streams(warehouse.spark, streams, partitions=2)

    return run_batch


def test_redelivered_events_are_deduplicated_regardless_of_delay(warehouse):
    run_batch = _make_stream_feeder(warehouse, touches.stream_events)
    table = touches.live_events_table(warehouse)
    with stop_after("append", table):
        run_batch(
            touch_events=[
                make_touch_event("e", "03-01", action="update"),
                make_touch_event("e", "03-01", action="create"),
            ]
        )
    run_batch(
        touch_events=[
            make_touch_event("e", "03-01", "12-31", action="again"),
            make_touch_event("old", "01-01", "12-31"),
        ]
    )
    assert collect_sorted_tuples(table.read(), "event_id", "action") == [
        ("e", "create"),
        ("old", None),
    ]


def test_visit_fact_recovers_from_failure_after_bronze_append(
    spark, tmp_path, warehouse
):
    run_batch = _make_stream_feeder(
        warehouse,
        touches.stream_visit_fact,
        Marts.of(spark, write_inputs(tmp_path / "inputs")),
    )
    with stop_after("append", warehouse.bronze_touch_log):
        run_batch(touch_events=[make_touch_event("e", "03-01 08:00", user_id="first")])
    run_batch(
        touch_events=[
            make_touch_event("e", "03-01 09:00", user_id="same day"),
            make_touch_event("e", "03-02", user_id="next day"),
        ]
    )
    assert collect_sorted_tuples(warehouse.fact_user_log.read(), "user_id") == [
        ("first",),
        ("same day",),
    ]


def test_hourly_counts_ignore_redeliveries_and_replayed_batches(warehouse):
    run_batch = _make_stream_feeder(warehouse, traffic.stream_hourly_touches)
    table = traffic.hourly_touches(warehouse)
    run_batch(
        touch_events=[
            make_touch_event("e1", "03-09 02:10"),
            make_touch_event("e1", "03-09 02:10"),
            make_touch_event("newest", "03-12 02:20"),
        ]
    )
    with stop_after("rewrite", table):
        run_batch(
            touch_events=[
                make_touch_event("newest", "03-12 02:20"),
                make_touch_event("just in time", "03-09 02:20", "03-12 02:20"),
            ]
        )
    run_batch(
        touch_events=[make_touch_event("too late", "03-09 02:20", "03-12 02:20:01")]
    )
    assert collect_sorted_tuples(table.read(), "window_start", "touches") == [
        (at("03-09 02:00"), 2),
        (at("03-12 02:00"), 1),
    ]
    assert "too late" in warehouse.quarantined("hourly_touches").read().first().record


def test_traffic_streams_handle_out_of_order_single_file_batches_without_data_loss(
    spark, warehouse
):
    inbox = Inbox(spark, warehouse.path("inbox"), files_per_batch=1)
    for event_times in (
        ["04-20 09:00"],
        ["03-01 09:00"],
        ["03-01 09:20", "04-20 09:00"],
    ):
        events = [make_touch_event(time, time, user_id="w") for time in event_times]
        inbox.deliver(
            "touch_events", make_df(spark, "touch_events", events).coalesce(1)
        )
    run_streams(
        spark,
        traffic.stream_hourly_touches(inbox, warehouse)
        + traffic.stream_sessions(inbox, warehouse),
    )
    expected = [(at("03-01 09:00"), 2), (at("04-20 09:00"), 1)]
    assert (
        collect_sorted_tuples(
            traffic.hourly_touches(warehouse).read(), "window_start", "touches"
        )
        == expected
    )
    assert (
        collect_sorted_tuples(
            traffic.browser_sessions(warehouse).read(), "session_start", "touches"
        )
        == expected
    )


def test_late_visit_merges_two_sessions_across_midnight(warehouse):
    run_batch = _make_stream_feeder(warehouse, traffic.stream_sessions)
    table = traffic.browser_sessions(warehouse)
    run_batch(
        touch_events=[
            make_touch_event("e1", "03-01 23:30", user_id="w"),
            make_touch_event("e2", "03-02 00:30", user_id="w"),
        ]
    )
    assert table.read().count() == 2
    with stop_while_overwriting(table):
        run_batch(
            touch_events=[make_touch_event("e3", "03-02 00:00", "03-03", user_id="w")]
        )
    run_batch()
    sessions = collect_sorted_tuples(
        table.read(), "session_start", "session_end", "touches"
    )
    assert sessions == [(at("03-01 23:30"), at("03-02 00:30"), 3)]


def test_campaign_spend_ignores_stale_pulls_and_removes_empty_groups(warehouse):
    run_batch = _make_stream_feeder(warehouse, spend.stream_campaign_spend)
    for pulled_at, currency in (("03-02", "EUR"), ("03-03", "USD"), ("03-01", "GBP")):
        report = {
            "date_stop": "2025-03-01",
            "spend": "2",
            "account_currency": currency,
            "pulled_at": at(pulled_at),
        }
        run_batch(feed_ad_reports=[report])
    totals_df = spend.campaign_spend(warehouse).read()
    assert collect_sorted_tuples(
        totals_df, "account_currency", "live_rows", "spend"
    ) == [("USD", 1, 2)]


def test_late_extracts_split_and_merge_scd2_versions(warehouse):
    run_batch = _make_stream_feeder(warehouse, users.stream_user_history)
    table = users.user_history(warehouse)

    def make_extract(name: str, updated_at: str, extracted_at: str) -> dict:
        return {
            "id": 1,
            "name": name,
            "updated_at": at(updated_at),
            "extracted_at": at(extracted_at),
        }

    run_batch(
        user_extracts=[
            make_extract("Ann", "03-01", "03-01"),
            make_extract("Ann", "03-05", "03-05"),
        ]
    )
    run_batch(user_extracts=[make_extract("Bo", "03-03", "03-03")])
    assert collect_sorted_tuples(table.read(), "valid_from", "valid_to", "name") == [
        (at("03-01"), at("03-02 23:59:59"), "Ann"),
        (at("03-03"), at("03-04 23:59:59"), "Bo"),
        (at("03-05"), OPEN_VALID_TO, "Ann"),
    ]
    run_batch(user_extracts=[make_extract("Ann", "03-03", "03-04")])
    assert collect_sorted_tuples(
        table.read(), "valid_from", "valid_to", "is_active"
    ) == [(at("03-01"), OPEN_VALID_TO, True)]


def test_live_orders_are_updated_by_higher_priority_channels_and_later_events(
    spark, tmp_path, warehouse
):
    run_batch = _make_stream_feeder(
        warehouse,
        orders.stream_orders,
        Marts.of(spark, write_inputs(tmp_path / "inputs")),
    )

    def read_live_orders() -> list[tuple]:
        return collect_sorted_tuples(
            orders.live_orders(warehouse).read(), "channel", "order_status"
        )

    refund = make_store_event("a1", "03-05", "app", "outcome")
    run_batch(
        subscription_events=[make_subscription_event("s", "03-05", "web")],
        store_events=[refund],
    )
    assert read_live_orders() == [
        ("store", "approved"),
        ("store", "refunded"),
        ("subscription", "approved"),
    ]
    run_batch(
        gateway_events=[make_card_event("g", "03-01", "web")],
        store_events=[make_store_event("a2", "03-06", "app", "income")],
    )
    assert read_live_orders() == [("card", "approved"), ("store", "approved")]
    assert list(Path(warehouse.path("progress/orders/state")).rglob("*.changelog"))


def test_refunds_match_approvals_within_one_week_before_or_after(warehouse):
    run_batch = _make_stream_feeder(warehouse, orders.stream_refund_matches)
    table = orders.refund_matches(warehouse)
    refund = make_card_event("refund", "03-08", "o", "refunded")
    with stop_after("append", table):
        run_batch(
            gateway_events=[make_card_event("before", "03-01", "o"), refund, refund]
        )
    run_batch(
        gateway_events=[
            refund,
            make_card_event("after", "03-15", "o"),
            make_card_event("too late", "03-15 00:00:01", "o"),
        ]
    )
    assert collect_sorted_tuples(
        table.read(), "approval_event_id", "seconds_between"
    ) == [("after", -604800), ("before", 604800)]
