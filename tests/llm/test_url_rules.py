import random
import re

import pytest

from martwright.llm.url_rules import (
    ALLOW,
    BLOCK,
    drop_blocked_pages,
    apply_url_rules,
    create_rules_df,
)
from tests.llm.support import PAGES_SCHEMA, with_conflicting_columns
from tests.support.inputs import make_df
from tests.support.plans import get_physical_plan
from tests.support.rows import nulls_last, collect_sorted_tuples

RULES_SCHEMA = "verdict string, host string, path string"
# Synthetic URLs, most of them intentionally malformed.
EDGE_CASE_URLS = [
    None,
    "",
    "a.b/a",
    "://",
    "h://a",
    "h://a?/a",
    "h://a:80/a",
    "h://.a./",
    "h://É.a/\nb#c",
]
EDGE_CASE_URLS.append("h://" + "a." * 999 + "b/")


def _reference_url_verdict(url: str | None, rules: list[tuple[str, str, str]]) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(ALLOW, None))
    return host, path, rule, verdict


@pytest.mark.parametrize("rule_count", [0, 12, 400])
def test_deeply_nested_rules_match_brute_force_reference(spark, rule_count):
    rng = random.Random(rule_count)

    def generate_host_and_path(max_labels: int, max_segments: int) -> tuple[str, str]:
        labels = rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        return ".".join(labels), "".join(
            rng.choices(["/", "/a", "/ab", "/😀"], k=rng.randint(0, max_segments))
        )

    rules = [
        (rng.choice([ALLOW, BLOCK]), *generate_host_and_path(3, 3))
        for _ in range(rule_count)
    ]
    host_path_pairs = (generate_host_and_path(5, 4) for _ in range(1500))
    urls = [
        *EDGE_CASE_URLS,
        *(
            f"https://{host.replace('b', 'B')}{path}?to=://a/"
            for host, path in host_path_pairs
        ),
    ]
    rows = [*enumerate(urls), (None, urls[-1]), (0, urls[0])]
    verdicts_df = apply_url_rules(
        with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows)),
        make_df(spark, RULES_SCHEMA, rules),
    )
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", get_physical_plan(verdicts_df)
    )
    expected = [(page_id, *_reference_url_verdict(url, rules)) for page_id, url in rows]
    assert collect_sorted_tuples(verdicts_df) == sorted(expected, key=nulls_last)


def test_allowlist_ignores_incomplete_rules(spark):
    rules_df = create_rules_df(
        spark,
        [(ALLOW, "Good.Example", None), (None, "example", "/"), (ALLOW, None, "/")],
    )
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(1, "http://www.good.example"), (2, "http://nogood.example/"), (3, None)],
    )
    assert collect_sorted_tuples(
        drop_blocked_pages(pages_df, rules_df, default=BLOCK), "page_id"
    ) == [(1,)]
