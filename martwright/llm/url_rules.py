"""URL filtering as a sort-merge range join, using only built-in Spark functions.

With its labels reversed, a host and all its subdomains form one key interval, as do all paths under a prefix. These
intervals are either nested or disjoint. A sweep line over the sorted interval endpoints and URLs gives each URL the
stack of intervals that contain it. The first sweep finds the rule hosts that match a URL; the second finds the longest
matching path prefix for each. Rules are never broadcast or cross joined with URLs, so the rule set can be any size.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from martwright.llm.classes import exclude_ids
from martwright.llm.ranges import range_partition_id, get_shuffle_partitions
from martwright.operators.joins import null_safe_join, union_all
from martwright.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# The stack of open host intervals is stored as a bigint bitmask, with one bit per label count.
MAX_RULE_LABELS = 62

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Neither byte occurs in UTF-8.
_SEPARATOR, _PAST_ALL = b"\xfe", b"\xff"
_SAMPLES_PER_RANGE = 20


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of ``(verdict, host, path)`` rules."""
    array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1).select(
        F.inline(
            array.cast("array<struct<verdict: string, host: string, path: string>>")
        )
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, best matching ``rule`` (or null) and ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns. A rule matches its host and all subdomains (ASCII
    case-insensitive) if its path is a prefix of the URL's. The longest rule takes precedence, then the longer host,
    then block over allow. Unmatched pages get the ``default`` verdict. Rules with a null host or verdict are ignored,
    and a null path matches every path.

    A port or username stays part of the host. A URL that is null or lacks ``://`` has an empty host and path.
    Duplicate pages and null ids are preserved, and extra columns are ignored.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.select(
        "page_id", _lower_ascii(host).alias("host"), path.alias("path")
    )
    rules = materialize(_deduplicate_rules(rules))

    matches = _match_longest_path_prefix(
        _match_rule_hosts(parsed.select("host", "path").distinct(), rules), rules
    )
    best_matches = matches.groupBy("host", "path").agg(F.max("rule").alias("winner"))
    return null_safe_join(parsed, best_matches, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("winner.text").alias("rule"),
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def drop_blocked_pages(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Drop pages blocked by ``apply_url_rules``, preserving all columns. Rows with a null id are always kept."""
    return exclude_ids(
        pages,
        apply_url_rules(pages, rules, default)
        .filter(F.col("verdict") == BLOCK)
        .select("page_id"),
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Return one row per reversed host ``labels`` and path ``prefix``, with a ``rule`` that sorts by precedence."""
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    text = F.concat(host, path)
    labels = _reversed_labels(host)
    depth_error = F.raise_error(
        F.concat(F.lit(f"A rule's host has more than {MAX_RULE_LABELS} labels: "), host)
    )
    ranked = rules.dropna(subset=["verdict", "host"]).select(
        F.when(F.size(labels) > MAX_RULE_LABELS, depth_error)
        .otherwise(labels)
        .alias("labels"),
        path.alias("prefix"),
        F.struct(
            F.length(text).alias("length"),
            F.length(host).alias("host_length"),
            "verdict",
            text.alias("text"),
        ),
    )
    return (
        ranked.toDF("labels", "prefix", "rule")
        .groupBy("labels", "prefix")
        .agg(F.max("rule").alias("rule"))
    )


def _match_rule_hosts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per URL and matching rule host, with that host's ``labels``."""
    labels = _reversed_labels(F.col("host"))
    points = urls.withColumn("key", _key(_host_key(labels), F.col("path")))
    bit = F.expr("shiftleft(1L, size(labels))").alias("bit")
    intervals = rules.select(
        _key(_host_key(F.col("labels"))).alias("key"), bit
    ).distinct()

    stack = F.sum(F.col("step") * F.col("bit")).over(_sweep_window("range"))
    matched = (
        _build_sweep_events(points, intervals)
        .withColumn("stack", stack)
        .filter("step = 0 AND stack > 0")
    )
    depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(MAX_RULE_LABELS)))
    match_depth = F.explode(
        F.filter(depths, lambda depth: F.getbit("stack", depth) == 1)
    )
    return matched.withColumn("depth", match_depth).select(
        "host", "path", F.slice(labels, 1, "depth").alias("labels")
    )


def _match_longest_path_prefix(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the ``rule`` with the longest matching path prefix, if any, for each URL and rule host."""
    rule_host = _host_key(F.col("labels"))
    # Including the URL's host makes keys distinct, so a path shared by many subdomains doesn't skew one partition.
    points = urls.select(
        "host", "path", _key(rule_host, F.col("path"), F.col("host")).alias("key")
    )
    intervals = rules.select(_key(rule_host, F.col("prefix")).alias("key"), "rule")

    events = _build_sweep_events(points, intervals).withColumn(
        "height", F.sum("step").over(_sweep_window("range"))
    )
    # The top of the stack is the last rule pushed at the current height.
    top_rule = F.last("rule", ignorenulls=True).over(_sweep_window("range", "height"))
    return (
        events.filter("step >= 0 AND height > 0")
        .withColumn("rule", top_rule)
        .filter("step = 0")
    )


def _build_sweep_events(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Build range-partitioned sweep-line events: points (``step`` 0) and prefix interval starts (1) and ends (-1).

    Intervals are replicated to every partition they overlap, so partitions can be swept independently. Partition
    boundaries are sampled, which affects only load balancing.
    """
    points = materialize(points)
    boundaries = _sample_range_boundaries(
        points.select("key").union(intervals.select("key"))
    )
    start = F.col("key")
    end = F.concat("key", F.lit(_PAST_ALL))
    partition_ids = F.sequence(
        range_partition_id(start, boundaries), range_partition_id(end, boundaries)
    )
    endpoints = intervals.withColumn("range", F.explode(partition_ids)).withColumn(
        "step", F.explode(F.lit([1, -1]))
    )
    events = union_all(
        points.withColumns(
            {"range": range_partition_id(start, boundaries), "step": F.lit(0)}
        ),
        endpoints.withColumn("key", F.when(F.col("step") == 1, start).otherwise(end)),
    )
    return events.repartitionById(len(boundaries) + 1, "range")


def _sample_range_boundaries(keys_df: DataFrame) -> list[bytes]:
    sample_modulus = (
        keys_df.count()
        // (_SAMPLES_PER_RANGE * get_shuffle_partitions(keys_df.sparkSession))
        + 1
    )
    sample = keys_df.filter(
        F.pmod(F.xxhash64("key"), F.lit(sample_modulus)) == 0
    ).collect()
    return sorted(bytes(key) for (key,) in sample)[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]


def _sweep_window(*partition_cols: str) -> WindowSpec:
    window = Window.partitionBy(*partition_cols).orderBy("key", F.desc("step"))
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _key(first: Column, *others: Column) -> Column:
    suffix_parts = (
        part for other in others for part in (F.lit(_SEPARATOR), other.cast("binary"))
    )
    return F.concat(first.cast("binary"), *suffix_parts)


def _host_key(labels: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("."))


def _reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
