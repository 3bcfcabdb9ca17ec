"""Detect licenses and license notices in documents.

Each template is reduced to a few fingerprints by winnowing, and an inverted index maps fingerprints
to templates. Where enough of a template's fingerprints occur at consistent offsets in a document,
the template is aligned with that region. The scan is map-only and needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfwise.llm.alignment import align, winnow
from shelfwise.llm.arrays import hash_ngrams, concat_ranges, is_run_start
from shelfwise.llm.documents import select_id_and_text, text_column
from shelfwise.llm.license_templates import COMMON_LICENSES, Template
from shelfwise.llm.tasks import Columns, make_text_udf
from shelfwise.llm.text import TextBatch, Words

FINDINGS_SCHEMA = """matches array<struct<
    license: string, coverage: double, matched_words: long, start: long, end: long,
    spans: array<struct<start: long, end: long>>>>"""
# The index is serialized with the tasks, so cap the total template size.
MAX_TEMPLATE_BYTES = 16 * 1024 * 1024


@dataclass(frozen=True)
class ScanSettings:
    """Fingerprinting and alignment parameters for the license scan.

    Any ``gram + window - 1`` consecutive words of a template contain one of its fingerprints.
    A candidate must share at least a ``min_shared`` fraction of the fingerprints. Its alignment may
    drift by ``band`` words and must match at least ``min_coverage`` of the template's words.
    """

    gram: int = 3
    window: int = 4
    min_shared: float = 0.2
    band: int = 24
    min_coverage: float = 0.7


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = COMMON_LICENSES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return each document's license ``matches`` by position, or an empty list if it has none.

    Each match contains the ``license``, the ``matched_words`` count, the template ``coverage``,
    ``start`` and ``end`` offsets in code points, and the ``spans`` that match word for word. Case,
    punctuation and layout are ignored. Overlapping matches are resolved by alignment score, then
    coverage, then template order.
    """
    scan_udf = make_text_udf(
        docs.sparkSession, _TemplateIndex(templates, settings).scan, FINDINGS_SCHEMA
    )
    return select_id_and_text(docs).select(
        "doc_id", scan_udf(text_column())["matches"].alias("matches")
    )


@dataclass(frozen=True)
class _Match:
    template: int
    score: int
    coverage: float
    places: np.ndarray


class _TemplateIndex:
    """Inverted index of (template, position) postings, sorted by fingerprint."""

    def __init__(self, templates: Sequence[Template], settings: ScanSettings) -> None:
        words = (
            TextBatch.of(template.wording for template in templates)
            .lowered()
            .prose_words()
        )
        if len(words.batch.raw) > MAX_TEMPLATE_BYTES:
            raise ValueError(
                f"scan for at most {MAX_TEMPLATE_BYTES} bytes of templates at a time"
            )
        if not templates or words.counts.min() < settings.gram:
            raise ValueError(
                f"give one or more templates, of at least {settings.gram} words each"
            )
        self._settings = settings
        self._licenses = [template.license for template in templates]
        word_ids, self._vocabulary = words.numbered()
        self._patterns = np.split(word_ids, words.offsets[1:-1])

        in_braces = np.zeros(len(words.batch.raw), bool)
        for brace_match in re.finditer(rb"\{[^{}]*\}", words.batch.raw):
            in_braces[brace_match.start() : brace_match.end()] = True
        required_masks = np.split(in_braces[words.starts], words.offsets[1:-1])
        self._required = [set(np.flatnonzero(mask).tolist()) for mask in required_masks]

        template_hashes = [
            hash_ngrams(pattern, settings.gram) for pattern in self._patterns
        ]
        selected = [winnow(hashes, settings.window) for hashes in template_hashes]
        self._sizes = list(map(len, selected))
        fingerprints = np.concatenate(
            [hashes[idx] for hashes, idx in zip(template_hashes, selected)]
        )
        order = np.argsort(fingerprints)
        self._prints = fingerprints[order]
        self._owners = np.repeat(np.arange(len(templates)), self._sizes)[order]
        self._places = np.concatenate(selected)[order]

    def scan(self, batch: TextBatch) -> Columns:
        words = batch.lowered().prose_words()
        local_ids, vocabulary = words.numbered()
        word_ids = (
            pc.index_in(vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[local_ids]
        )
        doc_matches: list[list[_Match]] = [[] for _ in batch.texts]
        for doc_idx, template_idx, positions, diagonals in self._hits(words, word_ids):
            start, end = words.offsets[doc_idx : doc_idx + 2]
            doc_matches[doc_idx] += self._matches(
                template_idx, positions, diagonals, word_ids[:end], start
            )
        return {
            "matches": [
                [self._report(m, words) for m in _suppress_overlapping_matches(matches)]
                for matches in doc_matches
            ]
        }

    def _hits(self, words: Words, word_ids: np.ndarray) -> Iterator[tuple]:
        """Yield the positions and diagonals of fingerprint hits per (document, template) pair."""
        starts = words.gram_starts(self._settings.gram)
        starts = starts[
            (word_ids[starts] >= 0) & (word_ids[starts + self._settings.gram - 1] >= 0)
        ]
        hashes = hash_ngrams(word_ids, self._settings.gram)[starts]
        posting_starts = np.searchsorted(self._prints, hashes)
        counts = np.searchsorted(self._prints, hashes, "right") - posting_starts
        postings = concat_ranges(posting_starts, counts)
        positions = np.repeat(starts, counts)

        pair_keys = (
            words.owners[positions] * len(self._patterns) + self._owners[postings]
        )
        order = np.argsort(pair_keys, kind="stable")
        for group in np.split(order, np.flatnonzero(is_run_start(pair_keys[order])))[
            1:
        ]:
            doc_idx, template_idx = divmod(pair_keys[group[0]], len(self._patterns))
            yield doc_idx, template_idx, positions[group], positions[
                group
            ] - self._places[postings[group]]

    def _matches(
        self,
        template_idx: int,
        positions: np.ndarray,
        diagonals: np.ndarray,
        word_ids: np.ndarray,
        cursor: int,
    ) -> Iterator[_Match]:
        """Yield the matches of one template in ``word_ids[cursor:]``, from left to right."""
        pattern = self._patterns[template_idx]
        settings = self._settings
        band = min(settings.band, len(pattern) // 2)
        min_hits = settings.min_shared * self._sizes[template_idx]
        required_ids = set(pattern[list(self._required[template_idx])].tolist())
        seen_diagonals = set()
        for i, (position, diagonal) in enumerate(
            zip(positions.tolist(), diagonals.tolist())
        ):
            if position < cursor or diagonal in seen_diagonals:
                continue
            seen_diagonals.add(diagonal)
            window_end = diagonal + len(pattern) + band
            window_diagonals = diagonals[i : np.searchsorted(positions, window_end)]
            if np.count_nonzero(abs(window_diagonals - diagonal) <= band) < min_hits:
                continue
            if not required_ids.issubset(
                word_ids[max(diagonal - band, cursor) : window_end].tolist()
            ):
                continue
            score, pairs = align(pattern, word_ids[cursor:], diagonal - cursor, band)
            coverage = len(pairs) / len(pattern)
            if coverage >= settings.min_coverage and self._required[
                template_idx
            ] <= set(pairs[:, 0]):
                yield _Match(template_idx, score, coverage, pairs[:, 1] + cursor)
                cursor += pairs[-1, 1] + 1

    def _report(self, match: _Match, words: Words) -> dict:
        is_span_start = np.diff(match.places, prepend=-2) > 1
        starts = words.batch.character_offsets(
            words.starts[match.places[is_span_start]]
        )
        ends = words.batch.character_offsets(
            words.ends[match.places[np.roll(is_span_start, -1)]]
        )
        return {
            "license": self._licenses[match.template],
            "coverage": match.coverage,
            "matched_words": len(match.places),
            "start": starts[0],
            "end": ends[-1],
            "spans": [{"start": start, "end": end} for start, end in zip(starts, ends)],
        }


def _suppress_overlapping_matches(matches: list[_Match]) -> list[_Match]:
    """Drop matches that share at least half their words with retained, higher-ranked matches."""
    selected, covered = [], set()
    for match in sorted(matches, key=lambda m: (-m.score, -m.coverage, m.template)):
        positions = set(match.places.tolist())
        if 2 * len(positions & covered) < len(positions):
            selected.append(match)
            covered |= positions
    return sorted(selected, key=lambda match: match.places[0])
