"""Parse the marketing attributes encoded in campaign names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import empty_as_null, label_by_keywords
from martwright.plans.lookups import Mappings

DEFAULT_LOCALE = "en"

# Keywords in a lowercased campaign name that identify its locale. The first matching locale is used.
LOCALE_KEYWORDS = {
    "dlo": ("dlo",),
    "es": ("spanish", "spain", "_es_"),
    "fr": ("french", "_fr_"),
    "de": ("german", "_de_"),
    "tr": ("turkiye",),
    "pl": ("polish",),
    "jp": ("japanese",),
}


def extract_campaign_tag(
    campaign_name: Column, suffix: str, skip_spacer: bool = True
) -> Column:
    """Extract the value of the first ``value_<suffix>@`` tag, or null if there is none.

    By convention, one separator character follows each ``@``, as in ``it_l@ tide_f@``, and any character
    in that position is skipped. Disable ``skip_spacer`` for names with no separator between tags.
    """
    prefix_pattern = r"(?:\A|@[^@])" if skip_spacer else r"(?:\A|@)"
    return empty_as_null(
        F.regexp_extract(campaign_name, f"{prefix_pattern}([^@]+)_{suffix}@", 1)
    )


def with_campaign_attributes(
    df: DataFrame,
    mappings: Mappings,
    skip_spacer: bool = True,
    names_from: DataFrame | None = None,
) -> DataFrame:
    """Add the locale, funnel, manager, budget mode and goal, parsed case-insensitively from ``campaign_name``.

    ``df`` is read twice unless ``names_from`` supplies a cheaper DataFrame containing all its campaign names.
    """
    campaign_name = F.lower("campaign_name")

    def extract_tag(suffix: str) -> Column:
        return extract_campaign_tag(campaign_name, suffix, skip_spacer)

    attributes = {
        "locale": F.coalesce(
            label_by_keywords(campaign_name, LOCALE_KEYWORDS),
            extract_tag("l"),
            F.lit(DEFAULT_LOCALE),
        ),
        "funnel": F.coalesce(extract_tag("f"), "ruled_funnel"),
        "manager": extract_tag("m"),
        "budget_optimisation": extract_tag("bo"),
        "campaign_goal": extract_tag("pg"),
    }
    mapped_df = mappings.with_first_rule(
        df, "funnel_rule", campaign_name, "ruled_funnel", names_from
    )
    return mapped_df.withColumns(attributes).drop("ruled_funnel")
