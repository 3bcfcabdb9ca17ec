"""Brute-force reference implementations of the text operators."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations, groupby

import xxhash


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalised_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def contamination(docs: list[tuple], items: list[tuple], window: int) -> list[tuple]:
    """Return each document's ID, word count, matched word count and sorted matching item IDs."""
    ngram_index: dict[tuple, set[str]] = {}
    for item_id, text in items:
        words = normalised_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_key = "" if item_id is None else str(item_id)
            ngram_index.setdefault(words[start : start + window], set()).add(item_key)
    sizes, results = set(map(len, ngram_index)), []
    for doc_id, text in docs:
        words = normalised_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        results.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_ids))
        )
    return results


def repeats(docs: list[tuple], length: int) -> list[tuple]:
    """Return each document's ID, byte length, repeated spans and the bytes outside those spans."""
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        t[n : n + length] for t in texts for n in range(len(t) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(docs, texts):
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                repeat_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        retained = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        results.append((doc_id, len(text), spans, retained))
    return results


def simhash(text: str | None, size: int = 4) -> int:
    words = split_on_whitespace(lower(text))
    shingles = (
        words[n : n + size] for n in range(max(len(words) - size + 1, bool(words)))
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def components(fingerprints: list[int], radius: int) -> set[frozenset[int]]:
    groups = {value: frozenset([value]) for value in fingerprints}
    for left, right in combinations(list(groups), 2):
        if ((left ^ right) % 2**64).bit_count() <= radius and right not in groups[left]:
            groups |= dict.fromkeys(merged := groups[left] | groups[right], merged)
    return set(groups.values())


def quality_counts(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = sorted(
        line for line in (text or "").split("\n") if split_on_whitespace(line)
    )
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            n + offset
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(len(list(group)) - 1 for _, group in groupby(lines)),
        n_repeat_words,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )
