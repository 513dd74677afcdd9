import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.license_scan import scan_licenses
from martwright.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from martwright.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_random_text,
)
from tests.support.rows import collect_sorted_tuples

LICENSE_NOTICES = {
    template.label: template.text
    for template in LICENSE_TEMPLATES
    if not template.is_phrase
}


def _words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=30))
def test_matching_statistics_agree_with_brute_force_substring_search(templates, text):
    statistics = SuffixAutomaton(
        template.encode() for template in templates
    ).matching_statistics(text.encode())
    for end, (_, length) in enumerate(statistics, 1):
        assert length == max(
            size
            for size in range(end + 1)
            if text[end - size : end] in "|".join(templates)
        )


def test_finds_all_phrase_occurrences_including_overlaps(spark):
    rng = random.Random(13)
    phrases = ["a a", "a b a", "b a", "b a b a é", "c"]
    fragments = ["a ", "B-", "é_", "É ", "c", "\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        "b",
        "a",
        *("".join(rng.choices(fragments, k=300)) for _ in range(20)),
    ]
    scanned = scan_licenses(
        make_documents_df(spark, texts),
        [LicenseTemplate(phrase, phrase, True) for phrase in phrases],
    )
    for (_, word_count, spans), words in zip(
        collect_sorted_tuples(scanned), map(_words, texts), strict=True
    ):
        candidates = (
            (start, phrase) for start in range(len(words)) for phrase in phrases
        )
        expected = [
            (start, phrase)
            for start, phrase in candidates
            if words[start : start + phrase.count(" ") + 1] == _words(phrase)
        ]
        assert (word_count, [(span.first_word, span.phrase) for span in spans]) == (
            len(words),
            expected,
        )


def test_distinguishes_similar_license_notices_embedded_in_text(spark):
    filler = generate_random_text(random.Random(14), 5000)
    scanned = scan_licenses(
        make_documents_df(
            spark,
            [f"{filler} {text.upper()} {filler}" for text in LICENSE_NOTICES.values()],
        )
    )
    for (_, _, spans), (label, text) in zip(
        collect_sorted_tuples(scanned), LICENSE_NOTICES.items(), strict=True
    ):
        assert [span for span in spans if not span.phrase] == [
            (label, None, 5000, 4999 + len(_words(text)), 1)
        ]


def test_matches_edited_notices_but_not_scattered_or_reordered_fragments(spark):
    rng = random.Random(15)
    words = LICENSE_NOTICES["mit"].split()
    fragments = [
        " ".join(words[start : start + 8]) for start in range(0, len(words), 8)
    ]
    texts = [
        apply_random_edits(rng, LICENSE_NOTICES["mit"], 4),
        " (made up) ".join(fragments),
        f"{LICENSE_NOTICES['mit']} {LICENSE_NOTICES['mit']}",
        f" {generate_random_text(rng, 50)} ".join(fragments),
        " ".join(reversed(fragments)),
    ]
    spans_by_doc = [
        spans
        for *_, spans in collect_sorted_tuples(
            scan_licenses(make_documents_df(spark, texts))
        )
    ]
    assert [[span.label for span in spans] for spans in spans_by_doc] == [
        ["mit"],
        ["mit"],
        ["mit", "mit"],
        [],
        [],
    ]
    assert 0.8 < spans_by_doc[0][0].coverage < 1
