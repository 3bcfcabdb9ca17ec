"""Test encoding, sequence packing and token files against whole-text tokenization."""

import io
import json
import random
import tracemalloc
import zlib
from dataclasses import replace
from unittest import mock

import numpy as np
import pytest
import zstandard
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from shelfwise.llm import queries, tokens, word_cache
from shelfwise.llm.packing import assemble_sequences, pack_documents
from shelfwise.llm.seekable import CorruptFileError
from shelfwise.llm.text import TextBatch
from shelfwise.llm.token_files import TokenShard, read_token_files, write_token_files
from shelfwise.llm.tokens import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_rows,
    random_text,
    sample_rows,
)
from tests.support import assert_same_rows, settings, collect_tuples

FRAGMENTS = st.sampled_from(
    [
        *" \n\t\r\x1c\x85\xa0\u2003\u3000aZ9'.é\u0301Σ漢🙂",
        "  ",
        "'s",
        "'ll",
        "<|endoftext|>",
        "the",
    ]
)
ROWS = [
    *((n, random_text(random.Random(n), n * 3)) for n in range(40, 0, -1)),
    (50, random_text(random.Random(0), 20_000)),
    *edge_case_rows(60),
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def either(request):
    vocabulary = Vocabulary.from_file(request.param, end_id=2)
    return vocabulary, whole_text_encoder(vocabulary)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file("byte_bpe_50k.json", end_id=0)


def whole_text_encoder(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.encode_special_tokens = vocabulary.literal_specials
    eos_ids = [] if vocabulary.end_id is None else [vocabulary.end_id]
    return (
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
        + eos_ids
    )


def encode_to_lists(vocabulary, texts):
    ids, offsets = vocabulary.encode(TextBatch.of(texts))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@search_settings(max_examples=300)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=3), max_size=25).map("".join), max_size=5
    )
)
def test_per_word_encoding_matches_whole_text_encoding(either, texts):
    vocabulary, encode = either
    assert encode_to_lists(vocabulary, texts) == list(map(encode, texts))


def test_encoding_with_cache_eviction_32_bit_ids_and_literal_specials(
    vocabulary, monkeypatch
):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 100)
    custom_vocab = replace(vocabulary, end_id=70_000, literal_specials=True)
    expected = list(map(whole_text_encoder(custom_vocab), EDGE_CASE_TEXTS))
    assert (
        encode_to_lists(custom_vocab, EDGE_CASE_TEXTS)
        == expected
        == encode_to_lists(custom_vocab, EDGE_CASE_TEXTS)
    )
    assert custom_vocab.id_type.itemsize == 4 and 50256 not in expected[-1]


def test_batch_peak_memory_is_independent_of_cache_size(vocabulary):
    encoder = tokens._Encoder(vocabulary)
    encoder.encode(TextBatch.of(["".join(f" w{n}" for n in range(100_000))]))
    tracemalloc.start()
    encoder.encode(TextBatch.of(["a few more words w7"]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 100_000


def test_uncached_words_are_tokenized_in_bulk(vocabulary):
    encoder = tokens._Encoder(vocabulary)
    text = " ".join(f"né{n}" for n in range(1000))
    encoder._tokenizer = spy = mock.Mock(wraps=encoder._tokenizer)
    ids, _ = encoder.encode(TextBatch.of([text]))
    assert [*ids, 0] == whole_text_encoder(vocabulary)(text)
    assert sum(len(call.args[0]) for call in spy.encode_batch_fast.call_args_list) < 50


def test_encoding_handles_cache_collisions_and_invalid_utf8(vocabulary, monkeypatch):
    monkeypatch.setattr(word_cache, "_SLOT_BITS", 2)
    encoder = tokens._Encoder(vocabulary)
    encode = whole_text_encoder(vocabulary)
    # Synthetic bytes that are not valid UTF-8.
    invalid_utf8 = b"one tw\xffo thr\xc3e four"
    for text in [
        invalid_utf8,
        *((text or "").encode() for _, text in ROWS),
        invalid_utf8,
    ]:
        ids, _ = encoder.encode(TextBatch([text]))
        assert [*ids, 0] == encode(text.decode(errors="replace"))


def test_context_dependent_tokenizer_falls_back_to_whole_text(vocabulary):
    definition = json.loads(vocabulary.definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    custom_vocab = Vocabulary(json.dumps(definition))
    assert encode_to_lists(custom_vocab, EDGE_CASE_TEXTS) == list(
        map(whole_text_encoder(custom_vocab), EDGE_CASE_TEXTS)
    )


def test_segments_cover_documents_and_sequences_contiguously(spark, vocabulary):
    packed_df = pack_documents(documents(spark, ROWS), vocabulary, length=48)
    token_stream, docs = [], []
    for segment in packed_df.orderBy("sequence_id", "offset").collect():
        assert divmod(len(token_stream), 48) == (segment.sequence_id, segment.offset)
        assert (
            0
            < segment.length
            == len(unpack_token_ids(segment.ids))
            <= 48 - segment.offset
        )
        if segment.start == 0:
            docs.append((segment.doc_id, segment.doc_tokens, []))
        assert (segment.doc_id, segment.start) == (docs[-1][0], len(docs[-1][2]))
        docs[-1][2].extend(unpack_token_ids(segment.ids))
        token_stream += unpack_token_ids(segment.ids)
    encode = whole_text_encoder(vocabulary)
    assert_same_rows(
        docs, [(doc_id, len(encode(text)), encode(text)) for doc_id, text in ROWS]
    )

    sequences = assemble_sequences(packed_df, 48).orderBy("sequence_id").collect()
    assert [
        n for row in sequences for n in unpack_token_ids(row.ids)[: row.n_tokens]
    ] == token_stream


@pytest.mark.parametrize(
    ("text", "ids"), [("a a", [64, 257, 0, 7, 7, 7]), ("a", [64, 0])]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, vocabulary, text, ids
):
    packed_df = pack_documents(documents(spark, [(5, text)]), vocabulary, length=6)
    (sequence,) = assemble_sequences(packed_df, length=6, pad_id=7).collect()
    assert unpack_token_ids(sequence.ids) == ids
    assert sequence.boundaries == [(0, 5, 0, sequence.n_tokens, sequence.n_tokens)]


@pytest.fixture(scope="module")
def data_set(spark, vocabulary, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest_df = write_token_files(
            documents(spark, ROWS), vocabulary, str(output_dir)
        )
    return output_dir, manifest_df.orderBy("shard").collect()


def test_token_files_round_trip_in_doc_id_order(spark, vocabulary, data_set):
    output_dir, manifest = data_set
    (output_dir / "shard-000000-abandoned.zst").write_bytes(b"left by a lost executor")
    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    encode = whole_text_encoder(vocabulary)
    assert_same_rows(
        [(r.doc_id, unpack_token_ids(r.ids)) for r in actual],
        [(n, encode(t)) for n, t in ROWS],
    )
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(n for n, _ in ROWS if n is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *(row.start + row.n_tokens for row in actual[:-1]),
    ]
    assert len(manifest) > 3

    filtered_df = read_token_files(spark, str(output_dir), doc_ids=[58, 3, 45])
    assert_same_rows(
        collect_tuples(filtered_df),
        [tuple(row) for row in actual if row.doc_id in (3, 58)],
    )


def test_failed_export_raises_on_read_and_can_be_retried(spark, vocabulary, tmp_path):
    docs_df = documents(spark, ROWS)
    output_dir = str(tmp_path)
    with pytest.raises(PySparkException):
        # Deliberately use an invalid tokenizer definition so that the tasks fail.
        write_token_files(docs_df, replace(vocabulary, definition="{}"), output_dir)
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, output_dir)

    write_token_files(docs_df, vocabulary, output_dir)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, vocabulary, output_dir)
    assert read_token_files(spark, output_dir).count() == len(ROWS)


def test_doc_id_filter_prunes_shards(spark, data_set):
    output_dir, manifest = data_set
    doc_ids = [manifest[1].last_doc_id, manifest[3].first_doc_id, -5, 10**9]
    filtered_df = read_token_files(spark, str(output_dir), doc_ids)
    assert filtered_df.rdd.getNumPartitions() == 2
    assert {row.doc_id for row in filtered_df.collect()} == set(doc_ids[:2])
    assert read_token_files(spark, str(output_dir), []).isEmpty()


def test_shard_is_valid_zstandard_and_corruption_is_isolated_per_frame(data_set):
    output_dir, manifest = data_set
    data = (output_dir / manifest[1].file).read_bytes()
    expected = [ids.tolist() for ids in TokenShard(io.BytesIO(data))]
    decompressed = (
        zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == sum(expected, [])

    # Deliberately corrupt the first frame by flipping one bit.
    corrupt_shard = TokenShard(
        io.BytesIO(data[:20] + bytes([data[20] ^ 1]) + data[21:])
    )
    assert corrupt_shard[-1].tolist() == expected[-1]
    with pytest.raises(CorruptFileError, match="frame 0"):
        corrupt_shard[0]
    for truncated in (data[:-1], data[5:], b""):
        with pytest.raises(CorruptFileError):
            TokenShard(io.BytesIO(truncated))


def test_packing_and_export_handle_empty_input(spark, vocabulary, tmp_path):
    assert pack_documents(documents(spark, []), vocabulary).isEmpty()
    assert pack_documents(
        documents(spark, [(1, None)]), replace(vocabulary, end_id=None)
    ).isEmpty()
    write_token_files(documents(spark, []), vocabulary, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_packed_sequences_query_on_sample_documents(spark, small_dir, vocabulary):
    encode = whole_text_encoder(vocabulary)
    ids = {
        n: encode(text)
        for n, text in sample_rows(small_dir, "documents", "doc_id", "text")
    }
    segments = queries.packed_sequences(spark, small_dir).collect()
    assert all(
        s.ids_crc32 == checksum(ids[s.doc_id][s.start : s.start + s.length])
        for s in segments
    )
    total_tokens = sum(map(len, ids.values()))
    assert sum(segment.length for segment in segments) == total_tokens
    assert {segment.sequence_id for segment in segments} == set(
        range(-(-total_tokens // 1024))
    )


def test_token_export_query_on_sample_documents(spark, small_dir):
    encode = whole_text_encoder(Vocabulary.from_file("word_bpe_49k.json", end_id=2))
    expected, start = [], 0
    for doc_id, text in sorted(sample_rows(small_dir, "documents", "doc_id", "text")):
        ids = encode(text)
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert_same_rows(collect_tuples(queries.token_export(spark, small_dir)), expected)
