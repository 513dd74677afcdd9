"""USD cross rates and the shared currency conversion logic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.columns import ColumnOrName, as_column
from martwright.functions.keys import row_hash
from martwright.functions.parsing import read_dotted_day
from martwright.functions.times import to_calendar_date, start_of_day
from martwright.operators.slices import explode_date_range
from martwright.sources.files import broadcast_if_small

# Supported currencies and their rate columns, in units per USD.
RATE_COLUMNS = {"EUR": "usd_to_eur", "GBP": "usd_to_gbp", "MXN": "usd_to_mxn"}


def compute_cross_rates(quotes: DataFrame) -> DataFrame:
    """Compute each distinct set of daily USD rates, with its earliest fetch time.

    The bank quotes every currency in its local currency, so a cross rate is the ratio of two quotes from
    the same date and fetch. Fetches missing a valid quote for any required currency are dropped.
    """
    rate = F.col("rate")
    pivoted_quotes = (
        quotes.filter((rate > 0) & (rate < float("inf")))
        .groupBy(read_dotted_day("exchangedate").alias("rate_date"), "fetched_at")
        .agg(
            *(
                F.max(F.when(F.col("currency") == code, rate)).alias(code)
                for code in ("USD", *RATE_COLUMNS)
            )
        )
        .dropna()
    )
    cross_rates = [
        (F.col("USD") / F.col(code)).alias(name) for code, name in RATE_COLUMNS.items()
    ]
    return (
        pivoted_quotes.groupBy("rate_date", *cross_rates)
        .agg(F.min("fetched_at").alias("first_fetched_at"))
        .select(row_hash("rate_date", *RATE_COLUMNS.values()).alias("fingerprint"), "*")
    )


def mark_current(rates: DataFrame) -> DataFrame:
    """Add ``is_current``, true for each day's latest revision."""
    latest_revision_time = F.max("first_fetched_at").over(
        Window.partitionBy("rate_date")
    )
    return rates.withColumn(
        "is_current", F.col("first_fetched_at") == latest_revision_time
    )


def convert_to_usd(amount: ColumnOrName, rate: ColumnOrName) -> Column:
    """Convert an amount to USD, rounded to cents, given a rate in units per USD."""
    return F.round(F.try_divide(as_column(amount).cast("double"), rate), 2)


class ExchangeRates:
    """Lookup of the latest revision of each day's exchange rates, with at most one row per date."""

    def __init__(self, revisions: DataFrame):
        rates = F.struct("rate_date", *RATE_COLUMNS.values())
        self._days = revisions.groupBy(F.col("rate_date").alias("_day")).agg(
            F.max_by(rates, "first_fetched_at").alias("_rates")
        )
        self._latest = self._days.agg(F.max("_rates")).scalar()

    def with_dollars(
        self,
        df: DataFrame,
        amount_col: str,
        currency_col: str,
        time_col: str,
        output_col: str,
    ) -> DataFrame:
        """Add the booked USD amount, rounded to cents, or null for a currency without rates.

        A daily rate applies only if ``time_col`` is exactly midnight on that date. All other rows use
        the latest available rate.
        """
        currency = F.col(currency_col)
        rate = F.coalesce(
            *(
                F.when(currency == code, F.col(f"_rates.{column}"))
                for code, column in RATE_COLUMNS.items()
            )
        )
        usd_amount = F.when(
            currency == "USD", F.round(amount_col, 2).cast("double")
        ).otherwise(convert_to_usd(amount_col, rate))
        return (
            df.join(
                broadcast_if_small(self._days),
                F.col(time_col) == start_of_day("_day"),
                "left",
            )
            .withColumn("_rates", F.coalesce("_rates", self._latest))
            .withColumn(output_col, usd_amount)
            .drop("_day", "_rates")
        )

    def with_rate_in_force(
        self, df: DataFrame, currency_col: str, time_col: str
    ) -> DataFrame:
        """Add the currency's latest ``rate`` dated on or before ``time_col``, and its ``rate_date``.

        Forward-filling rates over days without quotes turns the as-of lookup into an equi-join with a
        calendar. A single outlier date can make the calendar large regardless of source file size, so
        it is never broadcast.
        """
        map_args = (
            arg
            for code, column in RATE_COLUMNS.items()
            for arg in (F.lit(code), F.col(f"_rates.{column}"))
        )
        daily_rates = self._days.select(
            "_rates.rate_date",
            F.explode(F.create_map(*map_args)).alias(currency_col, "rate"),
        )
        next_rate_date = F.lead("rate_date").over(
            Window.partitionBy(currency_col).orderBy("rate_date")
        )
        rate_intervals = daily_rates.withColumn(
            "last_day", F.coalesce(F.date_sub(next_rate_date, 1), "rate_date")
        )
        calendar = explode_date_range(
            rate_intervals, "rate_date", "last_day", "_day"
        ).drop("last_day")

        lookup_date = F.when(
            F.col(time_col).isNotNull(),
            F.least(to_calendar_date(time_col), self._latest["rate_date"]),
        )
        with_lookup_date = df.withColumn("_day", lookup_date)
        return with_lookup_date.join(
            calendar.hint("merge"), [currency_col, "_day"], "left"
        ).drop("_day")
