import random
import statistics
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from martwright.operators.documents import parse_json_columns, serialize_nested
from martwright.operators.graphs import connected_components, find_roots
from martwright.operators.merges import upsert_by_key, filter_new_records
from martwright.operators.picks import (
    descending,
    get_earliest_records,
    first_per_key,
    get_latest_records,
)
from martwright.operators.sequences import (
    with_running_aggregates,
    max_aggregate,
    min_aggregate,
    median_from_counts,
    total,
)
from martwright.operators.sessions import sessionize
from martwright.operators.slices import (
    explode_date_range,
    explode_integer_range,
    explode_time_slices,
)
from martwright.plans.lookups import Mappings
from martwright.sources.inputs import Inputs
from tests.support.inputs import at, make_df, write_inputs
from tests.support.rows import collect_sorted_tuples

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def test_first_per_key_puts_nulls_last_and_groups_null_keys(spark):
    df = make_df(
        spark,
        "key string, value int",
        [("a", None), ("a", 1), ("a", 2), (None, 3), (None, 4), ("b", None)],
    )
    assert collect_sorted_tuples(first_per_key(df, ["key"], ["value"])) == [
        ("a", 1),
        ("b", None),
        (None, 3),
    ]
    assert collect_sorted_tuples(first_per_key(df, ["key"], [descending("value")])) == [
        ("a", 2),
        ("b", None),
        (None, 4),
    ]


def test_earliest_and_latest_records_keep_all_ties(spark):
    rows = [(None, 1, "x"), (None, 1, "y"), (None, 2, "z"), ("a", 5, "w")]
    df = make_df(spark, "key string, time int, value string", rows)
    assert collect_sorted_tuples(
        get_earliest_records(df, ["key"], "time"), "value"
    ) == [("w",), ("x",), ("y",)]
    assert collect_sorted_tuples(get_latest_records(df, ["key"], "time"), "value") == [
        ("w",),
        ("z",),
    ]


def test_merges_match_null_keys(spark):
    existing_df = make_df(
        spark, "key string, value int", [("kept", 1), ("both", 1), (None, 1)]
    )
    batch_df = make_df(
        spark,
        "key string, value int",
        [("both", 2), ("both", 3), (None, 2), ("new", 2)],
    )
    assert collect_sorted_tuples(
        filter_new_records(existing_df, batch_df, ["key"])
    ) == [("new", 2)]
    upserted_df = upsert_by_key(existing_df, batch_df, ["key"])
    assert collect_sorted_tuples(upserted_df) == [
        ("both", 2),
        ("both", 3),
        ("kept", 1),
        ("new", 2),
        (None, 2),
    ]
    assert collect_sorted_tuples(
        upsert_by_key(upserted_df, batch_df, ["key"])
    ) == collect_sorted_tuples(upserted_df)


@few_examples
@given(
    st.dictionaries(
        st.tuples(st.integers(0, 2), st.integers(-20, 20)),
        st.none() | st.integers(-9, 9),
        min_size=15,
    )
)
def test_running_aggregates_match_reference_implementation(spark, values):
    df = make_df(
        spark,
        "key int, time int, value int",
        [(*key_and_time, value) for key_and_time, value in values.items()],
    )
    aggregates = {
        "before": {"sum": total("value"), "max": max_aggregate("value")},
        "after": {"min": min_aggregate("value")},
    }
    result_df = with_running_aggregates(
        df, ["key"], ["time"], F.floor(F.col("time") / 5), **aggregates
    )
    expected = []
    for key, time in sorted(values):
        values_by_time = {
            row_time: value
            for (row_key, row_time), value in values.items()
            if row_key == key and value is not None
        }
        before = [values_by_time[t] for t in values_by_time if t < time]
        after = [values_by_time[t] for t in values_by_time if t > time]
        running_sum = sum(before) if before else None
        expected.append(
            (
                key,
                time,
                running_sum,
                max(before, default=None),
                min(after, default=None),
            )
        )
    assert (
        collect_sorted_tuples(result_df, "key", "time", "sum", "max", "min") == expected
    )


@few_examples
@given(
    st.lists(
        st.tuples(st.sampled_from([None, 1, 2]), st.integers(-12, 12)), min_size=10
    )
)
def test_median_from_counts_is_exact(spark, pairs):
    counts_df = make_df(
        spark,
        "group int, value int, times int",
        [(*pair, n) for pair, n in Counter(pairs).items()],
    )
    expected = {
        group: statistics.median(
            value for row_group, value in pairs if row_group == group
        )
        for group, _ in pairs
    }
    assert (
        dict(median_from_counts(counts_df, ["group"], "value", "times", 4).collect())
        == expected
    )


def test_nested_interval_does_not_end_session(spark):
    intervals = [
        ("10:00", "12:00"),
        ("10:05", "10:06"),
        ("12:30", "12:30"),
        ("13:00:01", "13:00:01"),
    ]
    rows = [("u", at(f"03-01 {start}"), at(f"03-01 {end}")) for start, end in intervals]
    intervals_df = make_df(
        spark, "user string, start timestamp_ntz, end timestamp_ntz", rows
    )
    assert [
        row[-1]
        for row in collect_sorted_tuples(
            sessionize(intervals_df, "user", "start", "end", 1800)
        )
    ] == [1, 1, 1, 2]


def test_slices_cover_a_period_exactly(spark):
    rows = [
        (at("03-01"), at("03-01 01:10")),
        (at("03-02"), at("03-02")),
        (at("03-04"), at("03-03")),
    ]
    periods_df = make_df(spark, "start timestamp_ntz, end timestamp_ntz", rows)
    slices = collect_sorted_tuples(
        explode_time_slices(periods_df, "start", "end", 3600),
        "slice_start",
        "slice_end",
    )
    assert slices == [
        (at("03-01"), at("03-01 01:00")),
        (at("03-01 01:00"), at("03-01 01:10")),
    ]
    days_df = explode_date_range(
        periods_df, F.to_date("start"), F.to_date("end"), "day"
    )
    assert collect_sorted_tuples(days_df, "day") == [
        (at("03-01").date(),),
        (at("03-02").date(),),
    ]


def test_explode_integer_range_emits_each_value_once_for_large_range(spark):
    numbers_df = explode_integer_range(
        make_df(spark, "first bigint, last bigint", [(3, 25_000)]),
        "first",
        "last",
        "number",
    )
    assert collect_sorted_tuples(numbers_df, "number") == [
        (number,) for number in range(3, 25_001)
    ]


def test_json_parsing_accepts_only_a_single_complete_object(spark):
    # Synthetic JSON documents, most of them deliberately malformed.
    valid = {'{"a": 1}': "1", ' \n{"a": "x", "a": "x"}\n': "x", "{}": None}
    malformed = [
        '{"a": 1} x',
        '{"a": 1}{"a": 1}',
        '{"a": 1},{"a": 1}]',
        '{"a": 1',
        "{'a': 1}",
        '[{"a": 1}]',
        "",
        None,
    ]
    json_df = make_df(
        spark,
        "text string, document string",
        [(text, text) for text in [*valid, *malformed]],
    )
    parsed = dict(parse_json_columns(json_df, document="struct<a string>").collect())
    assert parsed == {
        **{text: Row(a=value) for text, value in valid.items()},
        **dict.fromkeys(malformed),
    }


def test_schema_mismatch_in_one_map_entry_does_not_affect_others(spark):
    json_df = make_df(
        spark, "document string", [(r'{"x": 5, "y": {"a": 1}, "z": "{\"a\": 2}"}',)]
    )
    (parsed,) = parse_json_columns(
        json_df, document="map<string, struct<a string>>"
    ).first()
    assert parsed == {"x": None, "y": Row(a="1"), "z": None}


def test_only_nested_columns_are_serialized(spark):
    nested_df = spark.sql(
        "SELECT 1 AS plain, named_struct('a', 'é\"') AS s, array(1) AS l, map('k', 2) AS m"
    )
    assert collect_sorted_tuples(serialize_nested(nested_df)) == [
        (1, '{"a":"é\\""}', "[1]", '{"k":2}')
    ]


def test_connected_components_handles_long_chain_star_and_isolated_node(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(501, 550)),
        (900, 900),
    ]
    components = defaultdict(list)
    for node, component in collect_sorted_tuples(
        connected_components(make_df(spark, "a int, b int", edges))
    ):
        components[component].append(node)
    assert list(components.values()) == [list(range(200)), list(range(500, 550)), [900]]


def test_find_roots_resolves_long_chains_and_excludes_cycles(spark):
    chain = [(node, node - 1 if node else None) for node in range(70)]
    cycles = [(100, 101), (101, 102), (102, 100), (103, 100), (104, 104)]
    roots_df = find_roots(
        make_df(spark, "node int, parent int", [*chain, *cycles, (200, 999)])
    )
    assert collect_sorted_tuples(roots_df) == [
        *((node, 0, node) for node in range(70)),
        (200, 200, 0),
    ]


def test_lookup_results_match_with_and_without_broadcast(spark, tmp_path):
    mapping_rows = [
        (4, "rule", "", "any"),
        (2, "rule", "a.c", "dot"),
        (1, "rule", "zz", None),
        (3, "rule", "a.c", "late"),
    ]
    unknown_size_df = make_df(spark, "ref_mappings", mapping_rows)
    broadcastable_df = Inputs(
        spark,
        write_inputs(tmp_path, ref_mappings=unknown_size_df.toArrow().to_pylist()),
    ).read("ref_mappings")
    names_df = make_df(
        spark,
        "name string",
        [("",), ("a.c",), ("a.c zz",), ("abc",), ("xa.c",), (None,)],
    )
    for mappings in (Mappings(broadcastable_df), Mappings(unknown_size_df)):
        rule_result_df = mappings.with_first_rule(
            names_df, "rule", F.col("name"), "ruled"
        )
        assert [row[1] for row in collect_sorted_tuples(rule_result_df)] == [
            "any",
            "dot",
            None,
            "any",
            "dot",
            None,
        ]
        lookup_result_df = mappings.with_meaning(names_df, "rule", "name", "meaning")
        assert [row[1] for row in collect_sorted_tuples(lookup_result_df)] == [
            "any",
            "dot",
            None,
            None,
            None,
            None,
        ]
