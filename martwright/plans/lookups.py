"""Common lookups: reference mappings and web id to member id resolution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.columns import ColumnOrName, as_column
from martwright.operators.joins import null_safe_join
from martwright.sources.files import fits_broadcast

_CASE_INSENSITIVE_KINDS = ("country",)


def _lookup_key(kind: Column, term: Column) -> Column:
    return F.concat(
        kind,
        F.lit(":"),
        F.when(kind.isin(*_CASE_INSENSITIVE_KINDS), F.lower(term)).otherwise(term),
    )


class Mappings:
    """Reference mappings from ``kind`` and ``term`` to ``meaning``, deduplicated by lowest ``entry_id``.

    All kinds share one lookup table, so a plan with many lookups builds it once. It is broadcast only
    if its source files are small. A lookup never adds or drops rows.
    """

    def __init__(self, entries: DataFrame):
        self._entries = entries
        self._is_small = fits_broadcast(entries)
        lookup_table = entries.groupBy(
            _lookup_key(F.col("kind"), F.col("term")).alias("_term")
        ).agg(F.min(F.struct("entry_id", "meaning")).alias("_entry"))
        self._table = self._hinted(lookup_table)

    def with_entry(
        self, df: DataFrame, kind: str, value: ColumnOrName, output_col: str
    ) -> DataFrame:
        """Add the value's mapping entry: a struct with a nullable ``meaning``, or null if there is no match."""
        join_condition = _lookup_key(F.lit(kind), as_column(value)) == F.col("_term")
        return (
            df.join(self._table, join_condition, "left")
            .drop("_term")
            .withColumnRenamed("_entry", output_col)
        )

    def with_meaning(
        self, df: DataFrame, kind: str, value: ColumnOrName, output_col: str
    ) -> DataFrame:
        """Add the mapped value, or null if there is no match."""
        return self.with_entry(df, kind, value, output_col).withColumn(
            output_col, F.col(f"{output_col}.meaning")
        )

    def with_first_rule(
        self,
        df: DataFrame,
        kind: str,
        text: Column,
        output_col: str,
        text_source_df: DataFrame | None = None,
    ) -> DataFrame:
        """Add the mapped value of the first entry whose term is a literal substring of the text, or null.

        Each distinct text is exploded into substrings of every term length, which are joined to the rules.
        If ``df`` is expensive to compute, pass a cheaper DataFrame containing all its texts as ``text_source_df``.
        """
        rules = self._entries.filter(F.col("kind") == kind).select(
            "entry_id", "term", "meaning"
        )
        substrings = (
            (df if text_source_df is None else text_source_df)
            .select(text.alias("_text"))
            .distinct()
            .withColumn("lengths", rules.agg(F.collect_set(F.length("term"))).scalar())
            .withColumn("length", F.explode("lengths"))
            .withColumn("start", F.explode(F.sequence(F.lit(1), F.length("_text") + 1)))
            .select(
                "_text",
                F.substring("_text", F.col("start"), F.col("length")).alias("term"),
            )
        )
        matches = null_safe_join(substrings, self._hinted(rules), ["term"])
        first_matches = matches.groupBy("_text").agg(
            F.min_by("meaning", "entry_id").alias(output_col)
        )
        return null_safe_join(
            df.withColumn("_text", text), first_matches, ["_text"], "left"
        ).drop("_text")

    def _hinted(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self._is_small else df


def mapped_value_or_default(entry_col: str, default: Column | str) -> Column:
    """Return the entry's ``meaning``, even if null, or ``default`` if the lookup found no entry."""
    return F.when(
        F.col(entry_col).isNotNull(), F.col(f"{entry_col}.meaning")
    ).otherwise(default)


def with_mapped_member(df: DataFrame, id_map: DataFrame, web_id_col: str) -> DataFrame:
    """Add ``is_mapped`` (true if the web id is in the map) and ``mapped_member`` (its lowest member id as a string)."""
    members = id_map.groupBy(F.col("id").alias(web_id_col)).agg(
        F.lit(True).alias("is_mapped"),
        F.min("member_id").cast("string").alias("mapped_member"),
    )
    return null_safe_join(df, members, [web_id_col], "left")
