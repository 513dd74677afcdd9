"""Load exchange rates into the warehouse."""

from pyspark.sql import DataFrame

from martwright.jobs.warehouse import Warehouse
from martwright.plans.rates import compute_cross_rates
from martwright.sources.landing import read_csv, write_csv


def load_exchange_rates(warehouse: Warehouse, quotes: DataFrame) -> None:
    """Compute cross rates from the quotes, land them as CSV, stage them and append new rates to the reference table."""
    landing_path = warehouse.path("landing/exchange_rates")
    staging_table = warehouse.staged_rates
    write_csv(compute_cross_rates(quotes).select(*staging_table.columns), landing_path)
    staged_df = staging_table.rebuild(
        read_csv(warehouse.spark, landing_path, staging_table.ddl)
    )
    warehouse.exchange_rates.append_unseen(staged_df, ["rate_date", "fingerprint"])
