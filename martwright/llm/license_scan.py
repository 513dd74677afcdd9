"""Detect license text in documents using a suffix automaton built from all templates.

For each word in a document, the automaton gives the length of the longest template substring ending at that word.
Sufficiently long matches that occur in the same order in the document and a template are chained into a span.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from martwright.llm.arrays import (
    change_mask,
    split_words,
    flatten_with_spaces,
    translate,
)
from martwright.llm.batches import map_batches, select_texts
from martwright.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from martwright.llm.suffix_automaton import SuffixAutomaton

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII characters to 0.
_WORD_BYTE_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_SPAN_DDL = "label: string, phrase: string, first_word: bigint, last_word: bigint, coverage: double"


class _Match(NamedTuple):
    """An exact match between document words ``[start, end)`` and the template words ending at ``template_end``."""

    start: int
    end: int
    template_end: int


class _MatchChain(NamedTuple):
    """Ordered matches spanning document words ``[start, end)``. ``covered`` counts the matched template words."""

    covered: int
    start: int
    end: int
    template_end: int


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    min_match_words: int = 4,
    max_gap_words: int = 20,
    min_coverage: float = 0.55,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the detected license ``spans``, sorted by position, for each input row.

    A word is a run of ASCII letters, digits and non-ASCII characters. Matching is case-insensitive for A-Z. Each span
    has the template's ``label``, zero-based ``first_word`` and ``last_word`` indices, and ``coverage``, the fraction
    of template words matched. Every occurrence of a phrase template produces a span with ``phrase`` set. Other
    templates must reach ``min_coverage`` with matches of at least ``min_match_words``, at most ``max_gap_words``
    apart. If these spans overlap, the best-scoring one is kept, with ties broken by template order.

    Null text has zero words. IDs may be null or duplicated, and other columns are ignored.
    """
    scanner = _LicenseScanner(templates, min_match_words, max_gap_words, min_coverage)
    broadcast_scanner = documents.sparkSession.sparkContext.broadcast(scanner)
    ddl = f"doc_id bigint, n_words bigint, spans array<struct<{_SPAN_DDL}>>"
    return map_batches(
        select_texts(documents),
        lambda ids, texts: (ids, *broadcast_scanner.value.scan(texts)),
        ddl,
    )


def _words(texts: pa.Array) -> pa.ListArray:
    content, offsets = flatten_with_spaces(texts)
    content = translate(content, _WORD_BYTE_TABLE)
    in_word = content > 0
    return split_words(content, offsets, change_mask(in_word), in_word)


class _LicenseScanner:
    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        self._templates = templates
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        template_words = _words(
            pa.array([template.text for template in templates], pa.string())
        ).to_pylist()
        if not all(template_words):
            raise ValueError("Every template needs at least one word")
        word_to_id: dict[bytes, int] = {}
        sequences = [
            [word_to_id.setdefault(word, len(word_to_id)) for word in words]
            for words in template_words
        ]
        self._vocabulary = pa.array(list(word_to_id), pa.binary())
        self._sizes = [len(sequence) for sequence in sequences]
        self._known_pairs = [
            pair for sequence in sequences for pair in self._pairs(np.array(sequence))
        ]
        self._automaton = SuffixAutomaton(sequences)

        # Index phrases, and the template positions of each minimum-length match, by automaton state.
        self._phrases: dict[int, list[int]] = defaultdict(list)
        self._places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for template_id, sequence in enumerate(sequences):
            prefixes = list(self._automaton.matching_statistics(sequence))
            if templates[template_id].is_phrase:
                self._phrases[prefixes[-1][0]].append(template_id)
                continue
            for state, end in prefixes[min_match - 1 :]:
                self._places[self._automaton.suffix_state(state, min_match)].append(
                    (template_id, end)
                )

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list[list[tuple]]]:
        """Return the word count and license spans for each text."""
        words = _words(texts)
        offsets = words.offsets.to_numpy()
        tokens = (
            pc.index_in(words.values, self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )

        # Split at bigrams found in no template, since no match can cross them. Most segments are too short to scan.
        is_boundary = np.ones(len(tokens) + 1, bool)
        is_boundary[1:-1] = ~np.isin(self._pairs(tokens), self._known_pairs)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        candidate_indices = np.flatnonzero(
            np.diff(boundaries) >= min([self._min_match, *self._sizes])
        )
        starts = boundaries[candidate_indices]
        ends = boundaries[candidate_indices + 1]

        segments_by_text = [[] for _ in range(len(texts))]
        for text_idx, start, end in zip(
            np.searchsorted(offsets, starts, "right") - 1, starts, ends
        ):
            segments_by_text[text_idx].append(
                (int(start - offsets[text_idx]), tokens[start:end].tolist())
            )
        return np.diff(offsets), [
            self._spans(segments) if segments else [] for segments in segments_by_text
        ]

    def _pairs(self, tokens: np.ndarray) -> np.ndarray:
        return tokens[:-1].astype(np.int64) * (len(self._vocabulary) + 1) + tokens[1:]

    def _spans(self, segments: list[tuple[int, list[int]]]) -> list[tuple]:
        hits: list[tuple[int, _MatchChain]] = []
        # Match start positions, keyed by (template ID, end in template, end in document).
        starts: dict[tuple[int, int, int], int] = {}
        for offset, tokens in segments:
            for end, (state, length) in enumerate(
                self._automaton.matching_statistics(tokens), offset + 1
            ):
                for template_id in self._phrases_ending(state, length):
                    size = self._sizes[template_id]
                    hits.append((template_id, _MatchChain(size, end - size, end, size)))
                if length >= self._min_match:
                    for template_id, pos in self._places.get(
                        self._automaton.suffix_state(state, self._min_match), ()
                    ):
                        starts[template_id, pos, end] = starts.pop(
                            (template_id, pos - 1, end - 1), end - self._min_match
                        )

        matches = defaultdict(list)
        for (template_id, pos, end), start in starts.items():
            matches[template_id].append(_Match(start, end, pos))
        hits += self._best_fits(
            [
                (template_id, chain)
                for template_id in matches
                for chain in self._chains(matches[template_id])
            ]
        )
        return [
            self._span(template_id, chain)
            for template_id, chain in sorted(
                hits, key=lambda hit: (hit[1].start, hit[0])
            )
        ]

    def _phrases_ending(self, state: int, length: int) -> Iterator[int]:
        while state:
            yield from (
                template_id
                for template_id in self._phrases.get(state, ())
                if self._sizes[template_id] <= length
            )
            state = self._automaton.links[state]

    def _chains(self, matches: list[_Match]) -> Iterator[_MatchChain]:
        """Yield the highest-coverage chain ending at each match of a single template."""
        active_chains: list[_MatchChain] = []
        for start, end, template_end in sorted(matches):
            active_chains = [
                chain for chain in active_chains if start - chain.end <= self._max_gap
            ]
            best_chain = _MatchChain(end - start, start, end, template_end)
            for chain in active_chains:
                added_words = min(
                    end - start, end - chain.end, template_end - chain.template_end
                )
                if added_words > 0:
                    best_chain = max(
                        best_chain,
                        _MatchChain(
                            chain.covered + added_words, chain.start, end, template_end
                        ),
                    )
            active_chains.append(best_chain)
            yield best_chain

    def _best_fits(
        self, chains: list[tuple[int, _MatchChain]]
    ) -> Iterator[tuple[int, _MatchChain]]:
        """Greedily select non-overlapping chains that meet the minimum coverage, best score first.

        Unmatched words in either the template or the document span are penalized.
        """

        def cost_key(entry: tuple[int, _MatchChain]) -> tuple[int, int]:
            template_id, chain = entry
            unmatched_words = (
                self._sizes[template_id] + chain.end - chain.start - 2 * chain.covered
            )
            return unmatched_words - 2 * chain.covered, template_id

        used_positions: set[int] = set()
        for template_id, chain in sorted(chains, key=cost_key):
            positions = range(chain.start, chain.end)
            if chain.covered >= self._min_coverage * self._sizes[
                template_id
            ] and used_positions.isdisjoint(positions):
                used_positions.update(positions)
                yield template_id, chain

    def _span(self, template_id: int, chain: _MatchChain) -> tuple:
        template = self._templates[template_id]
        phrase = template.text if template.is_phrase else None
        return (
            template.label,
            phrase,
            chain.start,
            chain.end - 1,
            chain.covered / self._sizes[template_id],
        )
