"""Score document toxicity by tagging toxic words.

A conditional random field (CRF) estimates the probability that each word is toxic. Runs of
high-probability words form the toxic spans, and a logistic regression on the summed probabilities
gives the document score.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from shelfwise.llm.arrays import (
    dense_ids,
    hash_ngrams,
    build_struct_lists,
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
    mix64,
)
from shelfwise.llm.crf import FEATURE_BITS, UNKNOWN, Tagger, fit_tagger, minimise
from shelfwise.llm.documents import select_id_and_text, text_column
from shelfwise.llm.tasks import Columns, checkpoint_to_parquet, make_text_udf
from shelfwise.llm.text import TextBatch, Words

FINDINGS_SCHEMA = (
    "score double, toxic_words double,"
    "spans array<struct<start: long, end: long, probability: double>>"
)
# Byte lengths of the prefix and suffix features used alongside the full word.
STEM_BYTES = (4, 6, 7)
ENDING_BYTES = 4
# The assumed fraction of a toxic word's occurrences that are in toxic documents, and the minimum
# likelihood ratio against the base rate for labelling a word as toxic.
TOXIC_USE = 0.95
MIN_EVIDENCE = 3000.0


@dataclass(frozen=True)
class SampleBounds:
    """Size limits for the in-memory training set, sampled from the labelled rows by id hash.

    ``documents`` and ``text_bytes`` limit the toxic documents, and are doubled for the clean ones.
    The CRF itself is trained on at most ``tagged_words`` words, half from each class.
    """

    documents: int = 3000
    text_bytes: int = 4_000_000
    tagged_words: int = 400_000


@dataclass(frozen=True)
class ToxicityModel:
    tagger: Tagger
    curve: np.ndarray


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, bounds: SampleBounds = SampleBounds()
) -> ToxicityModel:
    """Fit a model on ``labels``, with columns ``doc_id``, ``toxic`` (1 or 0) and optional ``spans``.

    ``spans`` marks toxic text by ``start`` and ``end`` code point offsets, giving word-level labels.
    Where it is null or absent, the words of a toxic document are labelled by how strongly they are
    associated with toxic documents, and are left unlabelled if the evidence is inconclusive.

    Null labels are ignored, conflicting labels resolve to toxic, and identical texts are
    deduplicated. With no toxic examples, every score is near zero.
    """
    sample = labelled_sample(docs, labels, bounds)
    words = _words(TextBatch.from_arrow(sample["text"].combine_chunks()))
    is_toxic = sample["is_toxic"].to_numpy()
    features = _hash_features(words)
    tags = _infer_word_labels(words, features, is_toxic)
    _apply_spans(tags, words, sample["spans"].to_pylist())

    in_toxic_doc = is_toxic[words.owners]
    class_indices = (
        np.flatnonzero(mask)[: bounds.tagged_words // 2]
        for mask in (in_toxic_doc, ~in_toxic_doc)
    )
    train_idx = np.concatenate(list(class_indices))
    offsets = np.append(
        np.flatnonzero(is_run_start(words.owners[train_idx])), len(train_idx)
    )
    tagger = fit_tagger(features[:, train_idx], tags[train_idx], offsets)
    doc_features = _document_features(tagger.marginals(features, words.offsets), words)
    return ToxicityModel(tagger, _fit_logistic_regression(doc_features, is_toxic))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, cutoff: float = 0.5
) -> DataFrame:
    """Return each document's ``score`` (0 to 1), expected ``toxic_words`` and toxic ``spans``.

    A span is a run of words with probability at least ``cutoff``, reported with its ``start`` and
    ``end`` code point offsets and its maximum probability. Only the text is used. A text without
    words has no spans, and scores the same as one without toxic words.
    """
    score_udf = make_text_udf(
        docs.sparkSession,
        partial(_score_batch, model=model, cutoff=cutoff),
        FINDINGS_SCHEMA,
    )
    scored = select_id_and_text(docs).select(
        "doc_id", score_udf(text_column()).alias("found")
    )
    return scored.select("doc_id", "found.*")


def _score_batch(batch: TextBatch, model: ToxicityModel, cutoff: float) -> Columns:
    words = _words(batch)
    probs = model.tagger.marginals(_hash_features(words), words.offsets)
    toxic_idx = np.flatnonzero(probs >= cutoff)
    is_span_start = np.diff(toxic_idx + words.owners[toxic_idx], prepend=-2) > 1
    first_idx = toxic_idx[is_span_start]
    last_idx = toxic_idx[np.roll(is_span_start, -1)]
    return {
        "score": _logistic(_document_features(probs, words) @ model.curve),
        "toxic_words": np.bincount(words.owners, probs, len(batch)),
        "spans": build_struct_lists(
            words.owners[first_idx],
            len(batch),
            start=batch.character_offsets(words.starts[first_idx]),
            end=batch.character_offsets(words.ends[last_idx]),
            probability=np.maximum.reduceat(
                probs[toxic_idx], np.flatnonzero(is_span_start)
            ),
        ),
    }


def _words(batch: TextBatch) -> Words:
    return batch.lowered().prose_words()


def _hash_features(words: Words) -> np.ndarray:
    """Return hashed features, one column per word: full word, prefixes, suffix, previous word."""
    word_ids, vocabulary = words.numbered()
    lengths = pc.binary_length(vocabulary).to_numpy()
    offsets = lengths_to_offsets(lengths)
    word_bytes = np.frombuffer(vocabulary.buffers()[2], np.uint8, offsets[-1])
    byte_positions = concat_ranges(np.ones_like(lengths), lengths)

    def hash_ranges(
        positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        prefix_sums = np.append(
            np.uint64(0), np.cumsum(mix64(positions * 256 + word_bytes))
        )
        return prefix_sums[ends] - prefix_sums[starts]

    starts, ends = offsets[:-1], offsets[1:]
    prefix_ends = np.stack(
        [ends, *(np.minimum(starts + size, ends) for size in STEM_BYTES)]
    )
    reverse_positions = np.repeat(lengths, lengths) - byte_positions
    hashes = np.vstack(
        [
            hash_ranges(byte_positions, starts, prefix_ends),
            hash_ranges(
                reverse_positions, np.maximum(ends - ENDING_BYTES, starts), ends
            ),
        ]
    )
    hashes = (
        np.vstack([hashes, hashes[0]])
        + np.arange(len(hashes) + 1, dtype=np.uint64)[:, None]
    )
    buckets = (mix64(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
    features = buckets.take(word_ids, axis=1)
    features[-1] = np.roll(features[-1], 1)
    features[-1, words.offsets[:-1][words.counts > 0]] = 0
    return features


def _infer_word_labels(
    words: Words, features: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Infer word-level labels from document-level labels."""
    weights = _near_duplicate_weights(words, features[0])
    in_toxic_doc = is_toxic[words.owners]
    weighted_counts = weights * words.counts
    base_rate = (weighted_counts[is_toxic].sum() + 1) / (weighted_counts.sum() + 2)
    likelihood_ratios = np.where(
        is_toxic, TOXIC_USE / base_rate, (1 - TOXIC_USE) / (1 - base_rate)
    )
    doc_word_keys = (words.owners << FEATURE_BITS) + features[0]
    _, first_idx, counts = np.unique(
        doc_word_keys, return_index=True, return_counts=True
    )
    # Word occurrences are bursty, so repeats within a document are weighted sublinearly.
    log_ratios = (
        np.sqrt(counts.clip(max=4))
        * (weights * np.log(likelihood_ratios))[words.owners[first_idx]]
    )

    is_offensive = np.zeros(len(words), bool)
    for feature_ids in features[: 1 + len(STEM_BYTES)]:
        evidence = np.bincount(feature_ids[first_idx], log_ratios)
        is_offensive |= (evidence >= np.log(MIN_EVIDENCE))[feature_ids]

    is_harmless = np.isin(features[0], features[0][~in_toxic_doc], kind="table")
    return np.select(
        [in_toxic_doc & is_offensive, is_harmless], [1, 0], UNKNOWN
    ).astype(np.int8)


def _near_duplicate_weights(
    words: Words, word_hashes: np.ndarray, n_hashes: int = 4
) -> np.ndarray:
    """Weight documents so that each group of near-duplicates, found by MinHash, counts once."""
    starts = words.gram_starts(3)
    hashes = hash_ngrams(word_hashes, 3)[starts]
    group_sizes = np.ones(len(words.batch))
    doc_idx, first_idx = np.unique(words.owners[starts], return_index=True)
    for _ in range(n_hashes):
        hashes = mix64(hashes)
        groups = dense_ids(
            (np.minimum.reduceat(hashes, first_idx) >> np.uint64(2)).astype(np.int64)
        )
        group_sizes[doc_idx] = np.maximum(
            group_sizes[doc_idx], np.bincount(groups)[groups]
        )
    return 1 / group_sizes


def _apply_spans(
    tags: np.ndarray, words: Words, annotations: list[list[dict] | None]
) -> None:
    for doc_idx, spans in enumerate(annotations):
        if spans is not None:
            doc_slice = slice(*words.offsets[doc_idx : doc_idx + 2])
            starts, ends = map(
                words.batch.character_offsets,
                (words.starts[doc_slice], words.ends[doc_slice]),
            )
            tags[doc_slice] = 0
            for span in spans:
                tags[doc_slice] |= (starts < span["end"]) & (ends > span["start"])


def _document_features(probs: np.ndarray, words: Words) -> np.ndarray:
    """Return an intercept and log1p of each document's expected toxic word count and density."""
    expected = np.bincount(words.owners, probs, len(words.batch))
    density = 100 * expected / np.maximum(words.counts, 100)
    return np.column_stack(
        [np.ones(len(expected)), np.log1p(expected), np.log1p(density)]
    )


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray, penalty: float = 0.02
) -> np.ndarray:
    # Add one synthetic clean document so the fit is defined when a class has no examples.
    features, is_toxic = np.vstack([features, [1, 0, 0]]), np.append(is_toxic, False)

    def loss_and_gradient(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ coefs
        loss = (np.logaddexp(0, logits) - is_toxic * logits).sum() + penalty * (
            coefs @ coefs
        ) / 2
        return loss, (_logistic(logits) - is_toxic) @ features + penalty * coefs

    return minimise(loss_and_gradient, np.zeros(features.shape[1]))


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, bounds: SampleBounds
) -> pa.Table:
    """Collect a deduplicated sample of training texts, each with ``is_toxic`` and ``spans``."""
    spans = col("spans") if "spans" in labels.columns else lit(None).cast("array<int>")
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max("toxic") > 0).alias("is_toxic"), F.max(spans).alias("spans")
    )
    id_hash = xxhash64("doc_id")
    class_factors = {True: 1, False: 2}
    toxic, clean = (
        doc_labels.filter(col("is_toxic") == label)
        .orderBy(id_hash)
        .limit(factor * bounds.documents)
        for label, factor in class_factors.items()
    )
    candidates = checkpoint_to_parquet(
        select_id_and_text(docs)
        .join(broadcast(toxic.union(clean)), "doc_id")
        .groupBy(coalesce("text", lit("")).alias("text"))
        .agg(F.max("is_toxic").alias("is_toxic"), F.max("spans").alias("spans"))
        .withColumns({"draw": xxhash64("text"), "size": octet_length("text")})
        .filter(col("size") <= bounds.text_bytes)
    )
    within_bounds = lit(False)
    for label, factor in class_factors.items():
        # One id can map to many texts, so reapply the document limit.
        sizes = candidates.filter(col("is_toxic") == label).select("draw", "size")
        rows = sizes.orderBy("draw").take(factor * bounds.documents)
        cumulative_bytes = accumulate(row.size for row in rows)
        if count := sum(
            total <= factor * bounds.text_bytes for total in cumulative_bytes
        ):
            within_bounds |= (col("is_toxic") == label) & (
                col("draw") <= rows[count - 1].draw
            )
    return candidates.filter(within_bounds).toArrow().sort_by("draw")
