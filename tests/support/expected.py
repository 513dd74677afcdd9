"""Compute expected query results without Spark, using each query's SQL or simulating its runs in plain Python."""

import json
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from martwright.queries.sql import build_statement
from martwright.settings import Settings
from martwright.sources.schemas import INPUT_SCHEMAS
from tests.support.rows import Rows

# Run time, arrival cutoff (exclusive) and first report date for each of the three backfill runs.
RUNS = (
    (datetime(2025, 3, 21), "2025-03-21", None),
    (datetime(2025, 4, 11), "2025-04-11", "2025-03-06"),
    (datetime(2025, 5, 1), None, "2025-03-27"),
)
JSON_COLUMNS = {
    "bronze_card_report": ("routing", "transactions", "order_metadata"),
    "bronze_apm_report": ("transactions",),
    "bronze_subscription_report": (
        "payment_details",
        "subscription",
        "customer",
        "product",
        "invoice",
        "pause",
    ),
    "touch_payload_json": ("event_json",),
}

_ARRIVAL_TIME_COLUMNS = {
    **dict.fromkeys(("feed_ad_reports", "video_ad_reports"), "pulled_at"),
    **dict.fromkeys(
        ("gateway_events", "subscription_events", "touch_events"), "event_created_at"
    ),
    **dict.fromkeys(("user_extracts", "contact_extracts"), "extracted_at"),
    "store_events": r"epoch_ms(try_cast(regexp_extract(event_created_at, '^\d{1,13}$') AS BIGINT))",
    "fx_quotes": "fetched_at",
}
_REPORT_DATE_COLUMNS = {
    "feed_ad_reports": "date_stop",
    "video_ad_reports": "dimensions.stat_time_day",
}
# Source SQL statement and key columns for each gold table.
_GOLD_TABLES = {
    "dim_ad": ("unique_ads", "ad_id", "campaign_id"),
    "fact_ad_spend": (
        "ad_spend_enriched",
        "ad_id",
        "campaign_id",
        "ad_spend_time",
        "country_iso_code",
    ),
    "dim_user": ("current_users", "user_id"),
    "fact_subscription_order": ("subscription_orders", "order_id", "order_status"),
    "fact_marketing_order": ("marketing_orders", "order_id", "order_status"),
    "fact_user_log": (
        "fact_user_log",
        "event_time",
        "app_name",
        "event_name",
        "user_id",
    ),
}


def expected_rows(name: str, folder: str) -> Rows:
    reference_impl = _REFERENCE_IMPLEMENTATIONS.get(name)
    return (
        reference_impl(folder) if reference_impl else run_sql(name, folder).to_pylist()
    )


def run_sql(
    name: str, folder: str, filters: list[tuple[str, str]] = (), **tables: pa.Table
) -> pa.Table:
    """Run the named SQL statement in DuckDB, filtering the inputs by optional (table, condition) pairs."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            where = " AND ".join(
                [
                    "true",
                    *(
                        condition
                        for filter_table, condition in filters
                        if filter_table == table
                    ),
                ]
            )
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet' WHERE {where}"
            )
        for table, rows in tables.items():
            connection.register(table, rows)
        return pa.table(connection.sql(build_statement(name, given=tables)))


def to_canonical_json(value) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def read_input_rows(folder: str, name: str) -> Rows:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _build_as_of_filters(
    cutoff: str | None, start_date: str | None = None
) -> list[tuple[str, str]]:
    filters = [
        (table, f"{column} < '{cutoff}'")
        for table, column in _ARRIVAL_TIME_COLUMNS.items()
        if cutoff
    ]
    return filters + [
        (table, f"{column} >= '{start_date}'")
        for table, column in _REPORT_DATE_COLUMNS.items()
        if start_date
    ]


def _key(row: dict, *columns: str) -> tuple:
    return tuple(row[name] for name in columns)


def _to_table_with_query_schema(
    rows: Rows, name: str, folder: str, **extra_columns: pa.DataType
) -> pa.Table:
    """Build an Arrow table with the named statement's schema, since types can't be inferred from all-null columns."""
    return pa.Table.from_pylist(
        rows, pa.schema([*run_sql(name, folder).schema, *extra_columns.items()])
    )


def _build_dimension_history(folder: str, source: str, *key: str) -> list[Rows]:
    """Return the SCD Type 2 versions for each key, oldest first."""
    histories = defaultdict(list)
    for run_time, cutoff, start_date in RUNS:
        for row in run_sql(
            source, folder, _build_as_of_filters(cutoff, start_date)
        ).to_pylist():
            row.pop("event_time", None)
            history = histories[_key(row, *key)]
            if history and row.items() <= history[-1].items():
                continue
            if history:
                history[-1].update(
                    valid_to=run_time - timedelta(seconds=1), is_active=False
                )
            history.append(
                {
                    **row,
                    "valid_from": run_time,
                    "valid_to": datetime(9999, 1, 1),
                    "is_active": True,
                }
            )
    return list(histories.values())


def _expected_dim_ad(folder: str) -> Rows:
    return [
        version
        for history in _build_dimension_history(
            folder, "unique_ads", "ad_id", "campaign_id"
        )
        for version in history
    ]


def _expected_dim_user(folder: str) -> Rows:
    return [
        {
            **version,
            "is_test": ("@staff.example" if index else "staff.example")
            in (version["email"] or ""),
        }
        for history in _build_dimension_history(folder, "current_users", "user_id")
        for index, version in enumerate(history)
    ]


def _expected_fact_ad_spend(folder: str) -> Rows:
    rows_by_key = {}
    for run_time, cutoff, start_date in RUNS:
        for row in run_sql(
            "ad_spend_enriched", folder, _build_as_of_filters(cutoff, start_date)
        ).to_pylist():
            key = _key(row, "ad_id", "campaign_id", "ad_spend_time", "country_iso_code")
            rows_by_key[key] = {**row, "insertion_time": run_time}
    return list(rows_by_key.values())


def _append_unseen_orders(target_rows: Rows, batch: pa.Table, load_number: int) -> None:
    existing_keys = {_key(row, "order_id", "order_status") for row in target_rows}
    new_rows = (
        row
        for row in batch.to_pylist()
        if _key(row, "order_id", "order_status") not in existing_keys
    )
    target_rows.extend({**row, "load_number": load_number} for row in new_rows)


def _expected_order_facts(folder: str) -> tuple[Rows, Rows]:
    subscriptions, orders = [], []
    for load_number, (_, cutoff, _) in enumerate(RUNS, start=1):
        batch = run_sql("subscription_orders", folder, _build_as_of_filters(cutoff))
        _append_unseen_orders(subscriptions, batch, load_number)
        fallback = pa.Table.from_pylist(subscriptions, batch.schema)
        _append_unseen_orders(
            orders,
            run_sql(
                "marketing_orders",
                folder,
                _build_as_of_filters(cutoff),
                fallback_orders=fallback,
            ),
            load_number,
        )
    return subscriptions, orders


def _recent_orders(folder: str) -> Rows:
    start_dates = {
        "subscription_events": "2025-04-27",
        "gateway_events": "2025-04-23",
        "store_events": "2025-04-23",
    }
    filters = [
        (table, f"{_ARRIVAL_TIME_COLUMNS[table]} >= '{day}'")
        for table, day in start_dates.items()
    ]
    fallback = run_sql("subscription_orders", folder)
    return run_sql(
        "marketing_orders", folder, filters, fallback_orders=fallback
    ).to_pylist()


_VALIDITY_COLUMN_TYPES = {
    "valid_from": pa.timestamp("us"),
    "valid_to": pa.timestamp("us"),
}


def _expected_orders_with_user_version(folder: str) -> Rows:
    users = _to_table_with_query_schema(
        _expected_dim_user(folder),
        "current_users",
        folder,
        is_test=pa.bool_(),
        **_VALIDITY_COLUMN_TYPES,
    )
    return run_sql("orders_with_user_version", folder, dim_user=users).to_pylist()


def _expected_spend_by_ad_version(folder: str) -> Rows:
    ads = _to_table_with_query_schema(
        _expected_dim_ad(folder), "unique_ads", folder, **_VALIDITY_COLUMN_TYPES
    )
    spend = _to_table_with_query_schema(
        _expected_fact_ad_spend(folder), "ad_spend_enriched", folder
    )
    return run_sql(
        "spend_by_ad_version", folder, dim_ad=ads, fact_ad_spend=spend
    ).to_pylist()


def _expected_stale_fact_spend(folder: str) -> Rows:
    spend = _to_table_with_query_schema(
        _expected_fact_ad_spend(folder), "ad_spend_enriched", folder
    )
    return run_sql("stale_fact_spend", folder, fact_ad_spend=spend).to_pylist()


class _NumberWithSourceText(float):
    """A float that preserves its original JSON text."""

    def __init__(self, text: str):
        self.text = text


def _json_value_to_text(value, as_json: bool) -> str | None:
    if as_json or value is None:
        return None if value is None else to_canonical_json(value)
    return (
        value
        if isinstance(value, str)
        else getattr(value, "text", to_canonical_json(value))
    ) or None


def _entries(value) -> dict:
    return value if isinstance(value, dict) else {}


def _extract_subscription_records(payload: dict):
    required_fields = {
        "id",
        "status",
        "created_at",
        "processed_at",
        "amount",
        "retry_attempt",
    }
    for invoice in _entries(payload.get("invoices")).values():
        for order in _entries(_entries(invoice).get("orders")).values():
            if required_fields <= _entries(order).keys():
                yield {
                    **order,
                    **{
                        name: payload.get(name)
                        for name in ("customer", "product", "pause")
                    },
                    "invoice": {
                        name: value
                        for name, value in invoice.items()
                        if name != "orders"
                    },
                    "subscription": {
                        name: value
                        for name, value in payload.items()
                        if not isinstance(value, dict)
                    },
                }


def _bronze_report(folder: str, report_type: str, is_versioned) -> Rows:
    fields = getattr(Settings(), f"{report_type}_report").fields
    json_fields = (
        JSON_COLUMNS["bronze_subscription_report"]
        if report_type == "subscription"
        else ()
    )
    pulls_by_version = defaultdict(lambda: defaultdict(set))
    for report in read_input_rows(folder, "payment_reports"):
        try:
            payload = json.loads(
                report["payload"] or "", parse_float=_NumberWithSourceText
            )
        except ValueError:
            continue
        if report["report_type"] != report_type or not isinstance(payload, dict):
            continue
        for record in (
            _extract_subscription_records(payload)
            if report_type == "subscription"
            else [payload]
        ):
            field_values = {
                name: _json_value_to_text(record.get(name), name in json_fields)
                for name in fields
            }
            version = _key(field_values, *filter(is_versioned, fields))
            pulls_by_version[version][report["pulled_at"]].add(
                tuple(field_values.items())
            )
    return [
        dict(row, pulled_at=min(pulls))
        for pulls in pulls_by_version.values()
        for row in pulls[min(pulls)]
    ]


def _expected_touch_payloads(folder: str) -> Rows:
    rows = read_input_rows(folder, "touch_events")
    for row in rows:
        payload = row.pop("event_data")
        non_null = {
            name: value for name, value in (payload or {}).items() if value is not None
        }
        row.update(
            event_json=None if payload is None else to_canonical_json(non_null),
            filled_fields=len(non_null),
        )
        row.update(
            {name: non_null.get(name) for name in ("campaign", "quiz", "user_agent")}
        )
    return rows


def _expected_identity_clusters(folder: str) -> Rows:
    payloads = [
        row["event_data"]
        for row in read_input_rows(folder, "touch_events")
        if row["event_data"]
    ]
    sources = (
        (read_input_rows(folder, "user_id_map"), {"id": "w:", "member_id": "m:"}),
        (
            read_input_rows(folder, "contact_extracts"),
            {"user_id": "m:", "active_email": "e:"},
        ),
        (
            payloads,
            {"user_id": "w:", "associated_id": "w:", "member_id": "m:", "email": "e:"},
        ),
    )
    cluster_by_node = {}
    for rows, prefixes in sources:
        for row in rows:
            raw_ids = (
                (prefix, str(row[name]))
                for name, prefix in prefixes.items()
                if row[name] is not None
            )
            nodes = {
                prefix + (text.strip(" ").lower() if prefix == "e:" else text)
                for prefix, text in raw_ids
            }
            clusters = [
                cluster_by_node.setdefault(node, {node})
                for node in nodes - set(prefixes.values())
            ]
            largest = max(clusters, key=len, default=None)
            for cluster in clusters:
                if cluster is not largest:
                    largest |= cluster
                    cluster_by_node.update(dict.fromkeys(cluster, largest))
    rows = []
    for cluster in {
        id(cluster): cluster for cluster in cluster_by_node.values()
    }.values():
        member_count = sum(node.startswith("m:") for node in cluster)
        summary = {
            "cluster_id": min(cluster),
            "cluster_size": len(cluster),
            "member_count": member_count,
        }
        rows += ({"identifier": node, **summary} for node in cluster)
    return rows


def reference_removal_effects(journeys: Rows) -> Rows:
    """Compute Markov attribution by re-solving the chain with each media source removed."""
    sources = sorted({source for row in journeys for source in row["journey"]})
    state_index = {source: index for index, source in enumerate(sources, start=1)}
    transition_counts = np.zeros((len(sources) + 1, len(sources) + 3))
    for row in journeys:
        states = [
            0,
            *(state_index[source] for source in row["journey"]),
            -2 if row["converted"] else -1,
        ]
        np.add.at(transition_counts, (states[:-1], states[1:]), 1)
    transition_probs = transition_counts / np.maximum(
        transition_counts.sum(axis=1, keepdims=True), 1
    )

    def solve_conversion_prob(removed_states: list[int]) -> float:
        transient_probs = transition_probs[:, :-2].copy()
        transient_probs[:, removed_states] = 0
        return np.linalg.solve(
            np.eye(len(transient_probs)) - transient_probs, transition_probs[:, -2]
        )[0]

    conversions = sum(row["converted"] for row in journeys)
    baseline = solve_conversion_prob([])
    effects = {
        source: (
            1 - solve_conversion_prob([state_index[source]]) / baseline
            if conversions
            else 0
        )
        for source in sources
    }
    return [
        {
            "media_source": source,
            "user_count": sum(source in row["journey"] for row in journeys),
            "removal_effect": float(effect),
            "attributed_conversions": float(
                conversions and conversions * effect / sum(effects.values())
            ),
        }
        for source, effect in effects.items()
    ]


def _expected_row_counts(folder: str) -> Rows:
    bronze = "feed_ad_spend video_ad_spend card_report apm_report subscription_report users user_contacts touch_log"
    gold = {name: source for name, (source, *_) in _GOLD_TABLES.items()}
    layers = {
        "exchange_rates": "reference",
        **{f"bronze_{name}": "bronze" for name in bronze.split()},
    }
    return [
        {
            "table_name": name,
            "layer": layer,
            "row_count": len(expected_rows(gold.get(name, name), folder)),
        }
        for name, layer in {**layers, **dict.fromkeys(gold, "gold")}.items()
    ]


def _expected_clean_audit(folder: str) -> Rows:
    rules = {
        "fact_ad_spend": ["one row per key", "known to dim_ad"],
        "fact_subscription_order": ["one row per key", "known to fact_marketing_order"],
        "fact_marketing_order": ["one row per key"],
        "fact_user_log": ["one row per key"],
        "dim_ad": ["seamless versions", "one ad per ad_sk"],
        "dim_user": ["seamless versions"],
    }
    return [
        {
            "table_name": table["table_name"],
            "rule": rule,
            "checked_rows": table["row_count"],
            "violations": 0,
        }
        for table in _expected_row_counts(folder)
        for rule in rules.get(table["table_name"], [])
    ]


def _build_routine_run_batches(folder: str) -> list[dict[str, Rows]]:
    """Return each gold table's source batch for the initial load and for the routine incremental run."""
    sources = {name: source for name, (source, *_) in _GOLD_TABLES.items()}
    initial = {
        name: run_sql(source, folder, _build_as_of_filters("2025-04-28")).to_pylist()
        for name, source in sources.items()
    }

    start_dates = {
        "subscription_events": "2025-04-28",
        "gateway_events": "2025-04-24",
        "store_events": "2025-04-24",
    }
    filters = [
        (table, f"{_ARRIVAL_TIME_COLUMNS[table]} >= '{day}'")
        for table, day in start_dates.items()
    ]
    filters += [
        ("fx_quotes", "fetched_at < '2025-04-28'"),
        *_build_as_of_filters(None, "2025-04-16"),
    ]
    incremental = {
        name: run_sql(source, folder, filters).to_pylist()
        for name, source in sources.items()
    }

    lookback_start = datetime(2025, 4, 16)
    users = run_sql("assembled_users", folder).to_pylist()
    update_times = {
        row["user_id"]: filter(None, _key(row, "profile_at", "phone_at", "email_at"))
        for row in users
    }
    incremental["dim_user"] = [
        row
        for row in incremental["dim_user"]
        if any(time >= lookback_start for time in update_times[row["user_id"]])
    ]
    incremental["fact_user_log"] = [
        row
        for row in incremental["fact_user_log"]
        if row["event_time"] >= lookback_start
    ]
    return [initial, incremental]


def _expected_routine_run(folder: str) -> Rows:
    initial, incremental = _build_routine_run_batches(folder)
    totals = []
    for name, (_, *key) in _GOLD_TABLES.items():
        initial_rows, batch = initial[name], incremental[name]
        existing = {
            _key(row, *key): {**row, "event_time": None} for row in initial_rows
        }
        if name == "fact_ad_spend":
            merged_rows = list(
                (existing | {_key(row, *key): row for row in batch}).values()
            )
        elif name.startswith("dim"):
            merged_rows = initial_rows + [
                row
                for row in batch
                if existing.get(_key(row, *key)) != {**row, "event_time": None}
            ]
        else:
            merged_rows = initial_rows + [
                row for row in batch if _key(row, *key) not in existing
            ]
        amount_column = (
            "spend_amt"
            if name == "fact_ad_spend"
            else "order_converted_amt" if name.endswith("order") else None
        )
        for run_number, rows in enumerate((initial_rows, merged_rows), start=1):
            amount = amount_column and sum(
                Decimal(str(row[amount_column] or 0)) for row in rows
            )
            totals.append(
                {
                    "run_number": run_number,
                    "table_name": name,
                    "row_count": len(rows),
                    "amount": amount,
                }
            )
    return totals


def _expected_user_erasure(folder: str) -> Rows:
    deleted_ids = set(run_sql("deleted_identifiers", folder)["identifier"].to_pylist())
    id_columns_by_table = {
        "bronze_users": ["id"],
        "bronze_touch_log": ["user_id", "member_id"],
        **{
            f"bronze_{report_type}_report": ["customer_account_id"]
            for report_type in ("card", "apm", "subscription")
        },
        **{
            name: ["user_id"]
            for name in ("bronze_user_contacts", *_GOLD_TABLES)
            if "_ad" not in name
        },
    }
    counts = []
    for name, columns in id_columns_by_table.items():
        rows = expected_rows(_GOLD_TABLES.get(name, [name])[0], folder)
        if name == "bronze_subscription_report":
            rows = [_entries(json.loads(row["customer"] or "null")) for row in rows]
        erased = sum(
            any(
                _json_value_to_text(row.get(column), False) in deleted_ids
                for column in columns
            )
            for row in rows
        )
        rows_after = len(rows) if name.endswith("order") else len(rows) - erased
        counts.append(
            {
                "table_name": name,
                "rows_before": len(rows),
                "erased_rows": erased,
                "rows_after": rows_after,
            }
        )
    return counts


def _expected_visit_compaction(folder: str) -> Rows:
    visits_by_date = defaultdict(list)
    for visit in expected_rows("fact_user_log", folder):
        visits_by_date[visit["event_time"].date()].append(visit)
    return [
        {
            "event_date": event_date,
            "row_count": len(visits),
            "user_count": len({visit["user_id"] for visit in visits} - {None}),
            "first_event_time": min(visit["event_time"] for visit in visits),
            "last_event_time": max(visit["event_time"] for visit in visits),
            "files_after": 1,
        }
        for event_date, visits in visits_by_date.items()
    ]


_REFERENCE_IMPLEMENTATIONS = {
    "warehouse_routine_run": _expected_routine_run,
    "deleted_user_erasure": _expected_user_erasure,
    "visit_fact_compaction": _expected_visit_compaction,
    "warehouse_audit": _expected_clean_audit,
    "stale_fact_spend": _expected_stale_fact_spend,
    "warehouse_refresh": _expected_row_counts,
    "dim_ad": _expected_dim_ad,
    "dim_user": _expected_dim_user,
    "fact_ad_spend": _expected_fact_ad_spend,
    "fact_subscription_order": lambda folder: _expected_order_facts(folder)[0],
    "fact_marketing_order": lambda folder: _expected_order_facts(folder)[1],
    "recent_orders_lookback": _recent_orders,
    "orders_with_user_version": _expected_orders_with_user_version,
    "spend_by_ad_version": _expected_spend_by_ad_version,
    "bronze_card_report": lambda folder: _bronze_report(
        folder, "card", lambda name: name != "is_secured"
    ),
    "bronze_apm_report": lambda folder: _bronze_report(
        folder, "apm", lambda name: True
    ),
    "bronze_subscription_report": lambda folder: _bronze_report(
        folder, "subscription", ("id", "status").__contains__
    ),
    "touch_payload_json": _expected_touch_payloads,
    "identity_clusters": _expected_identity_clusters,
    "markov_attribution": lambda folder: reference_removal_effects(
        expected_rows("user_journeys", folder)
    ),
}
