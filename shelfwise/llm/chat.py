"""Format multimodal conversations as training text with a loss mask."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from shelfwise.functions.columns import ColumnOrName, as_column
from shelfwise.llm import chat_template as template
from shelfwise.llm.arrays import lengths_to_offsets
from shelfwise.llm.chat_parts import (
    Audio,
    Document,
    Image,
    Part,
    Text,
    TokenCosts,
    read_part,
)
from shelfwise.llm.tasks import Columns, map_batches, checkpoint_to_parquet
from shelfwise.llm.text import BATCH_BYTES, TextBatch
from shelfwise.llm.tokens import Vocabulary
from shelfwise.operators.joins import SkewJoiner

SEGMENTS_SCHEMA = """
    conv_id long, is_whole boolean, block int, segment int, n_turns long, text string,
    n_tokens long, loss_spans array<struct<start: long, end: long>>,
    attachments array<struct<
        number: int, kind: string, uri: string, turn: long, start: long, end: long, n_tokens: long>>
"""
DIGEST_SCHEMA = """digest struct<
    n_turns: long, turns_sha256: string, loss_chars: long, loss_sha256: string,
    formatted_chars: long, n_tokens: long, n_attachments: long>
"""
TRAINED_ROLE = "assistant"
_ROWS_PER_BATCH = 5000


def text_parts(text: ColumnOrName) -> Column:
    """Build the ``parts`` array for a text-only message."""
    content = as_column(text).cast("string").alias("text")
    return array(struct(lit("text").alias("type"), content))


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    costs: TokenCosts = TokenCosts(),
    max_turns: int = 4096,
    segment_chars: int = 1_000_000,
) -> DataFrame:
    """Build training text from rows of ``conv_id``, ``turn``, ``role`` and ``parts``.

    Each part is a struct with a ``type`` and the fields of the matching class in ``chat_parts``.
    The output contains the ``text``, the ``loss_spans`` covering assistant text, and the
    ``attachments`` in placeholder order. Offsets are in code points. ``n_tokens`` is the sum of
    text tokens, expanded attachment tokens and one token per marker.

    A conversation normally produces one row with ``is_whole`` set. Conversations with more than
    ``max_turns`` turns are range-partitioned, with one ``block`` per task. Within a block, a new
    ``segment`` starts at the first turn after ``segment_chars`` is reached. Turns are never split
    or dropped.

    Null roles, texts and parts are treated as empty. Null turns sort last, with ties broken by
    role and parts. Duplicate rows are kept as separate turns, and null is a valid ``conv_id``.
    """
    turns_df = turns.select(col("conv_id").cast("long"), "turn", "role", "parts")
    sort_cols = [asc_nulls_last(name) for name in turns_df.columns]
    # Use the hash as the join key because, unlike conv_id, it is never null.
    turns_df = turns_df.withColumn("key", xxhash64("conv_id"))
    oversized_keys = checkpoint_to_parquet(
        turns_df.groupBy("key").count().filter(col("count") > max_turns)
    )
    joiner = SkewJoiner.from_counts(
        oversized_keys, "key", spread_by=struct("turn", "parts")
    )

    regular_df = joiner.join(turns_df, oversized_keys, "key", "left_anti").repartition(
        "conv_id"
    )
    blocks_df = regular_df.sortWithinPartitions(*sort_cols).withColumn(
        "block", lit(None).cast("int")
    )
    if not oversized_keys.isEmpty():
        oversized_df = joiner.join(
            turns_df, oversized_keys, "key", "left_semi"
        ).repartitionByRange(*sort_cols)
        sorted_df = oversized_df.sortWithinPartitions(*sort_cols)
        blocks_df = blocks_df.unionByName(
            sorted_df.withColumn("block", spark_partition_id())
        )
    format_fn = partial(
        _format_partition, vocabulary=vocabulary, costs=costs, limit=segment_chars
    )
    return map_batches(blocks_df, format_fn, SEGMENTS_SCHEMA)


def audit_conversations(segments: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute a digest of each to check for data loss.

    ``turns_sha256`` hashes the role and content of every parsed turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text selected by the loss mask.

    Unsplit conversations are hashed in their input partition. Hashing is sequential, so a single
    task streams all segments of a split conversation, holding one batch in memory at a time.
    """
    partial_df = map_batches(
        segments, _digest_whole_conversations, f"{SEGMENTS_SCHEMA}, {DIGEST_SCHEMA}"
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "block", "segment"
    )
    digests_df = map_batches(
        sorted_df, _digest_split_conversations, f"conv_id long, {DIGEST_SCHEMA}"
    )
    return digests_df.select("conv_id", "digest.*")


class Transcript:
    """Visitor that renders the parts of each turn into a single formatted text."""

    def __init__(self, costs: TokenCosts) -> None:
        self._costs = costs
        self._pieces: list[str] = []
        self._waiting: list[str] = []
        self._turn, self._is_trained = None, False
        self.length = self.n_turns = self.other_tokens = 0
        self.texts: list[str] = []
        self.loss_spans: list[dict] = []
        self.attachments: list[dict] = []
        self._mark(template.BEGIN)

    def __str__(self) -> str:
        return "".join(self._pieces)

    def add_turn(self, turn: int | None, role: str, parts: Iterable[Part]) -> None:
        opening, closing = template.TURN_MARKERS.get(
            role, (template.SAYS, template.END_ROLE)
        )
        self._turn, self._is_trained = turn, role == TRAINED_ROLE
        if role not in template.TURN_MARKERS:
            self._mark(template.ROLE)
            self._waiting.append(role)
        self._mark(opening)
        for part in parts:
            part.accept(self)
        self._mark(closing)
        self.n_turns += 1

    def visit_text(self, part: Text) -> None:
        # Buffer adjacent text parts and escape them together, as a control string could span them.
        self._waiting.append(part.text or "")

    def visit_image(self, part: Image) -> None:
        self._attach("image", part.uri, self._costs.image(part))

    def visit_audio(self, part: Audio) -> None:
        self._attach("audio", part.uri, self._costs.audio(part))

    def visit_document(self, part: Document) -> None:
        self._attach("document", part.uri, self._costs.document(part))

    def _attach(self, kind: str, uri: str | None, n_tokens: int) -> None:
        index = len(self.attachments)
        span = self._mark(f"{template.PLACEHOLDERS[kind]}{index}]", n_tokens)
        metadata = {"kind": kind, "uri": uri, "turn": self._turn, "n_tokens": n_tokens}
        self.attachments.append({"number": index, **metadata, **span})

    def _mark(self, marker: str, n_tokens: int = 1) -> dict:
        if text := template.escape("".join(self._waiting)):
            self.texts.append(text)
            span = self._write(text)
            if self._is_trained:
                self.loss_spans.append(span)
        self._waiting.clear()
        self.other_tokens += n_tokens
        return self._write(marker)

    def _write(self, text: str) -> dict:
        self._pieces.append(text)
        self.length += len(text)
        return {"start": self.length - len(text), "end": self.length}


def _format_partition(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    costs: TokenCosts,
    limit: int,
) -> Iterator[Columns]:
    buffer, buffered_chars = [], 0
    for key, transcript in _iter_transcripts(_iter_records(batches), costs, limit):
        buffer.append((*key, transcript))
        buffered_chars += transcript.length
        if buffered_chars >= BATCH_BYTES or len(buffer) >= _ROWS_PER_BATCH:
            yield _build_segments(buffer, vocabulary)
            buffer, buffered_chars = [], 0
    if buffer:
        yield _build_segments(buffer, vocabulary)


def _iter_transcripts(
    rows: Iterator[dict], costs: TokenCosts, limit: int
) -> Iterator[tuple[tuple, Transcript]]:
    for (conv_id, block), turns in groupby(rows, itemgetter("conv_id", "block")):
        segment, transcript = 0, Transcript(costs)
        for row in turns:
            if transcript.n_turns and transcript.length >= limit:
                yield (conv_id, False, block, segment), transcript
                segment = segment + 1
                transcript = Transcript(costs)
            transcript.add_turn(
                row["turn"], row["role"] or "", map(read_part, row["parts"] or ())
            )
        yield (conv_id, block is None and segment == 0, block, segment), transcript


def _build_segments(records: list[tuple], vocabulary: Vocabulary) -> Columns:
    conv_ids, is_whole, blocks, segments, transcripts = zip(*records)
    texts = TextBatch.of(
        text for transcript in transcripts for text in transcript.texts
    )
    text_offsets = lengths_to_offsets(
        [len(transcript.texts) for transcript in transcripts]
    )
    token_counts = np.diff(vocabulary.encode(texts)[1][text_offsets])
    return {
        "conv_id": conv_ids,
        "is_whole": is_whole,
        "block": blocks,
        "segment": segments,
        "n_turns": [transcript.n_turns for transcript in transcripts],
        "text": list(map(str, transcripts)),
        "n_tokens": token_counts
        + [transcript.other_tokens for transcript in transcripts],
        "loss_spans": [transcript.loss_spans for transcript in transcripts],
        "attachments": [transcript.attachments for transcript in transcripts],
    }


def _digest_whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        whole_rows, split_rows = batch.filter(batch["is_whole"]), batch.filter(
            pc.invert(batch["is_whole"])
        )
        digests = [
            _compute_digest([segment]) for segment in _iter_records([whole_rows])
        ]
        null_columns = dict.fromkeys(batch.schema.names, [None] * len(whole_rows))
        yield {**null_columns, "conv_id": whole_rows["conv_id"], "digest": digests}
        yield {
            **dict(zip(split_rows.schema.names, split_rows.columns)),
            "digest": [None] * len(split_rows),
        }


def _digest_split_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def iter_digests() -> Iterator[tuple]:
        for conv_id, segments in groupby(_iter_records(batches), itemgetter("conv_id")):
            first = next(segments)
            yield conv_id, first["digest"] or _compute_digest(chain([first], segments))

    results = iter_digests()
    while chunk := list(islice(results, _ROWS_PER_BATCH)):
        yield dict(zip(("conv_id", "digest"), zip(*chunk)))


def _compute_digest(segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_tokens = n_attachments = 0
    for segment in segments:
        for role, content in template.parse_turns(segment["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        for span in segment["loss_spans"]:
            loss_text = template.unescape(segment["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        formatted_chars += len(segment["text"])
        n_tokens += segment["n_tokens"]
        n_attachments += len(segment["attachments"])
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "n_tokens": n_tokens,
        "n_attachments": n_attachments,
    }


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch[start : start + 256].to_pylist()
