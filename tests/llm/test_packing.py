"""Tests that packing preserves every document's token ids and follows the harmonic bin-packing rule."""

import zlib
from collections import Counter
from itertools import accumulate, groupby
from operator import itemgetter
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    make_corpus,
    make_edge_case_corpus,
    make_edge_case_rows,
    read_sample_rows,
)
from tillbook.llm.corpus import read_corpus
from tillbook.llm.packing import pack_documents, with_checksum
from tillbook.llm.tokens import CachingEncoder, packed_ids


def group_pieces(pieces, key, order):
    return [
        list(group)
        for _, group in groupby(
            sorted(pieces, key=itemgetter(key, order)), itemgetter(key)
        )
    ]


def encode_texts(tokenizer_file, texts):
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def assert_packed(result, rows, tokenizer_file, capacity):
    """Assert that the pieces reconstruct each row's token ids and form valid sequences. Return the sequences."""
    pieces = with_checksum(result).toArrow().to_pylist()
    assert all(
        piece["ids_crc32"] == zlib.crc32(piece["ids"])
        and len(piece["ids"]) == 4 * piece["length"]
        for piece in pieces
    )
    documents = group_pieces(pieces, "row_id", "start")
    expected = zip(rows, encode_texts(tokenizer_file, [row["text"] for row in rows]))
    reconstructed = Counter(
        (parts[0]["doc_id"], b"".join(part["ids"] for part in parts))
        for parts in documents
    )
    assert reconstructed == Counter(
        (row["doc_id"], packed_ids([*token_ids, 1])) for row, token_ids in expected
    )
    for parts in documents:
        *starts, total = [0, *accumulate(part["length"] for part in parts)]
        assert [(part["start"], part["doc_tokens"]) for part in parts] == [
            (start, total) for start in starts
        ]

    sequences = group_pieces(pieces, "sequence_id", "offset")
    for parts in sequences:
        *offsets, length = [0, *accumulate(part["length"] for part in parts)]
        assert [part["offset"] for part in parts] == offsets and length <= capacity
    return sequences


def test_packs_sample_by_size_class_with_low_padding(
    spark, sample_tables, tokenizer_file
):
    result = pack_documents(read_corpus(spark, sample_tables), tokenizer_file)
    sequences = assert_packed(
        result, read_sample_rows(sample_tables), tokenizer_file, 2048
    )
    fixed_count_sequences = [
        parts for parts in sequences if 0 < parts[0]["size_class"] < 16
    ]
    assert len(fixed_count_sequences) > 0.9 * len(sequences)
    assert all(
        {2048 // part["length"] for part in parts} == {len(parts)}
        for parts in fixed_count_sequences
    )
    assert sum(
        part["length"] for parts in sequences for part in parts
    ) > 0.98 * 2048 * len(sequences)


def test_unlimited_padding_does_not_split_documents_within_capacity(
    spark, tiny_tables, tokenizer_file
):
    result = pack_documents(
        read_corpus(spark, tiny_tables), tokenizer_file, max_padding=1
    )
    assert result.filter("doc_tokens <= 2048 and length != doc_tokens").isEmpty()


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_full_text_tokenization(tokenizer_file, vocabulary):
    rng = Random(3)
    vocab_path = Path(tokenizer_file).with_name(vocabulary)
    fragments = [
        *"   \n\n\t \u0085 　\x1c'.à日🎁",
        "the",
        "'s",
        "ll",
        "12",
        "<|endoftext|>",
    ]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)),
    ]
    encoded = CachingEncoder(vocab_path.read_text()).encode(
        pa.array(["skipped", *texts]).slice(1)
    )
    assert encoded == list(map(packed_ids, encode_texts(str(vocab_path), texts)))


def test_handles_edge_case_rows_and_empty_input(spark, tokenizer_file):
    assert_packed(
        pack_documents(make_edge_case_corpus(spark), tokenizer_file, capacity=100),
        make_edge_case_rows(),
        tokenizer_file,
        100,
    )
    assert pack_documents(make_corpus(spark, []), tokenizer_file).isEmpty()
