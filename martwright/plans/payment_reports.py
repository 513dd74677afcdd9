"""Flatten payment gateway reports into records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.json_values import (
    JSON_OBJECT_TYPE,
    to_json_string,
    json_object_to_map,
    json_text,
)
from martwright.functions.keys import row_hash
from martwright.functions.parsing import parse_timestamp
from martwright.functions.times import MINUTE, period_start
from martwright.operators.documents import parse_json_columns, quote_lossy_numbers
from martwright.operators.evaluation import with_columns_evaluated_once
from martwright.operators.picks import get_earliest_records
from martwright.settings import ReportLayout
from martwright.sources.schemas import string_columns_ddl

BROKEN_PAYLOAD = "broken_payload"
INCOMPLETE_ORDER = "incomplete_order"

# Keys required on every order in a subscription report; their values may be null.
REQUIRED_ORDER_KEYS = (
    "id",
    "status",
    "created_at",
    "processed_at",
    "amount",
    "retry_attempt",
)

_SUBSCRIPTION_PARTS = ("customer", "product", "pause")
_RAW_ORDERS_SCHEMA = (
    f"struct<invoices map<string, struct<orders map<string, {JSON_OBJECT_TYPE}>>>>"
)


def parse_report_records(reports: DataFrame, layout: ReportLayout) -> DataFrame:
    """Parse reports of one type into one record per order, with the layout's fields as strings.

    ``problem`` is null for valid records. A malformed payload produces one record with its raw text in
    ``broken_text``. ``slice_start`` is the start of the request window in which the payload was last updated.
    """
    payload = F.col("payload")
    raw_reports = reports.withColumns(
        {"text": payload, "written": quote_lossy_numbers(payload)}
    )
    parse_orders = (
        _subscription_orders if layout.report_type == "subscription" else _single_orders
    )
    orders, fields = parse_orders(
        raw_reports.filter(F.col("report_type") == layout.report_type), layout
    )
    record_columns = {
        "slice_start": period_start(
            parse_timestamp("reported_at"), layout.slice_minutes * MINUTE
        ),
        "problem": F.col("problem"),
        "broken_text": F.when(F.col("problem") == BROKEN_PAYLOAD, F.col("text")),
        **fields,
    }
    # A plain projection would make optimizer constraint propagation grow exponentially in a downstream join.
    return with_columns_evaluated_once(orders, record_columns).select(
        "merchant", "pulled_at", *record_columns
    )


def _single_orders(
    reports: DataFrame, layout: ReportLayout
) -> tuple[DataFrame, dict[str, Column]]:
    payload_schema = (
        f"struct<{string_columns_ddl(dict.fromkeys((*layout.fields, 'updated_at')))}>"
    )
    payload = F.col("payload")

    def extract_field(name: str) -> Column:
        # Numbers nested in objects and arrays stay unquoted.
        parsed_field = f"payload.`{name}`"
        quoted_field = f"written.`{name}`"
        use_parsed = (
            f"written IS NULL OR substring({parsed_field}, 1, 1) IN ('{{', '[')"
        )
        return F.expr(
            f"CASE WHEN {parsed_field} = '' THEN NULL WHEN {use_parsed} THEN {parsed_field} ELSE {quoted_field} END"
        )

    orders = parse_json_columns(
        reports, payload=payload_schema, written=payload_schema
    ).withColumns(
        {
            "reported_at": payload["updated_at"],
            "problem": F.when(payload.isNull(), BROKEN_PAYLOAD),
        }
    )
    return orders, {name: extract_field(name) for name in layout.fields}


def _subscription_orders(
    reports: DataFrame, layout: ReportLayout
) -> tuple[DataFrame, dict[str, Column]]:
    payload = F.col("payload")
    invoice = F.col("invoice")
    order = F.col("order")
    subscriptions = parse_json_columns(
        reports, payload=JSON_OBJECT_TYPE, written=_RAW_ORDERS_SCHEMA
    ).withColumns(
        {
            "reported_at": json_text(payload["updated_at"]),
            "is_broken": payload.isNull(),
            "subscription": F.to_json(
                F.map_filter(
                    payload, lambda _, value: json_object_to_map(value).isNull()
                )
            ),
            **{name: to_json_string(payload[name]) for name in _SUBSCRIPTION_PARTS},
        }
    )
    has_required_keys = F.size(
        F.array_except(F.lit(list(REQUIRED_ORDER_KEYS)), F.map_keys(order))
    ).eqNullSafe(0)
    orders = (
        subscriptions.select(
            "*",
            F.explode_outer(json_object_to_map(payload["invoices"])).alias(
                "invoice_key", "invoice"
            ),
        )
        .withColumn("invoice", json_object_to_map(invoice))
        .withColumn(
            "invoice_text",
            F.to_json(F.map_filter(invoice, lambda key, _: key != "orders")),
        )
        .select(
            "*",
            F.explode_outer(json_object_to_map(invoice["orders"])).alias(
                "order_key", "order"
            ),
        )
        .filter(F.col("order_key").isNotNull() | F.col("is_broken"))
        .withColumn("order", json_object_to_map(order))
        .withColumn(
            "written", F.expr("written.invoices[invoice_key].orders[order_key]")
        )
        .withColumn(
            "problem",
            F.when(F.col("is_broken"), BROKEN_PAYLOAD).when(
                ~has_required_keys, INCOMPLETE_ORDER
            ),
        )
    )
    json_columns = {
        name: F.col(name) for name in ("subscription", *_SUBSCRIPTION_PARTS)
    }
    json_columns |= {
        "invoice": F.col("invoice_text"),
        "payment_details": to_json_string(order["payment_details"]),
    }
    scalar_fields = F.coalesce("written", order)
    return orders, {
        name: json_columns.get(name, json_text(scalar_fields[name]))
        for name in layout.fields
    }


def version_key(layout: ReportLayout) -> list[str]:
    """Return the columns that uniquely identify a version of a reported order."""
    return [layout.id_field, "fingerprint"]


def to_bronze_records(records: DataFrame, layout: ReportLayout) -> DataFrame:
    """Project valid records to the bronze schema."""
    return records.filter(F.col("problem").isNull()).select(
        row_hash(*layout.versioned).alias("fingerprint"), *layout.fields, "pulled_at"
    )


def first_sightings(versions: DataFrame, layout: ReportLayout) -> DataFrame:
    """Return each version's distinct records from the earliest pull that contains it."""
    return get_earliest_records(versions.distinct(), version_key(layout), "pulled_at")


def deduplicate_report_versions(records: DataFrame, layout: ReportLayout) -> DataFrame:
    """Return deduplicated bronze records, equivalent to a full load."""
    return first_sightings(to_bronze_records(records, layout), layout)
