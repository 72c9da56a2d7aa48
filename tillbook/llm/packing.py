"""Harmonic bin packing of tokenized documents into training sequences (Lee and Lee, 1985).

A piece longer than 1/(j+1) of a sequence and at most 1/j belongs to size class j, and any j pieces of that
class form a sequence. Each task therefore needs only one open sequence per class and no data from other
tasks, so texts are tokenized and packed within their input partition, without a shuffle.
"""

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm.batches import slice_text_batches
from tillbook.llm.tokens import ID_BYTES, CachingEncoder, packed_ids

_PIECE_COLUMNS = ("doc_id", "row_id", "start", "length", "doc_tokens")
_PLACEMENT_COLUMNS = ("sequence_id", "offset", "size_class")
_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in _PIECE_COLUMNS),
        ("ids", pa.binary()),
        *((name, pa.int64()) for name in _PLACEMENT_COLUMNS),
    ]
)
_PIECES_PER_BATCH = 4096


class _Piece(NamedTuple):
    doc_id: int | None
    row_id: int
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def get_default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE vocabulary under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    eos_token_id: int = 1,
    num_classes: int = 16,
    max_padding: float = 0.08,
) -> DataFrame:
    """Tokenize each document, append `eos_token_id`, split it into pieces and pack them into sequences.

    A piece covers `length` of its document's `doc_tokens` tokens, from zero-based index `start`; `ids`
    stores them as little-endian unsigned 32-bit integers. It is placed at `offset` in sequence `sequence_id`.
    Sequences have no gaps and at most `capacity` tokens; their ids are unique but not consecutive.

    A piece is split to fit the next size class exactly if a sequence of equally long pieces would have
    a padding fraction above `max_padding`; at 1, only documents longer than a sequence are split. The
    last of the `num_classes` size classes packs all shorter pieces using next-fit. Pieces left over at
    the end of a task are packed together into sequences with `size_class` 0.

    A null or empty text yields only the EOS token. Every row is packed, including duplicates and rows with
    a null id, and `row_id` distinguishes them. Pieces of equal length keep their order, other columns are
    ignored, and an empty input gives an empty result. The output is deterministic for the same partitions.
    """
    if not 1 <= num_classes <= capacity:
        raise ValueError("classes must lie between 1 and the capacity")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core, so the tokenizer's own threads would only compete for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        base_id = TaskContext.get().partitionId() << 33
        encoder = CachingEncoder(tokenizer_json.value)
        eos_bytes = packed_ids([eos_token_id])
        encoded_docs = (
            row
            for batch in slice_text_batches(batches)
            for row in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]))
        )
        pieces = (
            piece
            for row_id, (doc_id, ids) in enumerate(encoded_docs, base_id)
            for piece in _split_document(
                doc_id, row_id, ids + eos_bytes, capacity, num_classes, max_padding
            )
        )
        rows = _assign_sequence_offsets(
            _build_sequences(pieces, capacity, num_classes), base_id
        )
        while chunk := list(islice(rows, _PIECES_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=_SCHEMA)

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        pack_partition, from_arrow_schema(_SCHEMA)
    )


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each piece's token ids so that a data loader can verify what it reads."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        *_PLACEMENT_COLUMNS,
        "row_id",
        "ids",
    )


def _split_document(
    doc_id: int | None,
    row_id: int,
    ids: bytes,
    capacity: int,
    num_classes: int,
    max_padding: float,
) -> Iterator[_Piece]:
    start, num_tokens = 0, len(ids) // ID_BYTES
    while start < num_tokens:
        length = min(num_tokens - start, capacity)
        size_class = capacity // length
        if (
            size_class < num_classes
            and size_class * length < (1 - max_padding) * capacity
        ):
            length = capacity // (size_class + 1)
        yield _Piece(
            doc_id,
            row_id,
            start,
            length,
            num_tokens,
            ids[start * ID_BYTES : (start + length) * ID_BYTES],
        )
        start += length


def _build_sequences(
    pieces: Iterable[_Piece], capacity: int, num_classes: int
) -> Iterator[tuple[int, list[_Piece]]]:
    open_sequences: dict[int, list[_Piece]] = defaultdict(list)
    last_class_remaining = capacity
    for piece in pieces:
        size_class = min(capacity // piece.length, num_classes)
        if size_class == num_classes:
            if piece.length > last_class_remaining:
                yield num_classes, open_sequences.pop(num_classes)
                last_class_remaining = capacity
            last_class_remaining -= piece.length
        open_sequences[size_class].append(piece)
        if len(open_sequences[size_class]) == size_class < num_classes:
            yield size_class, open_sequences.pop(size_class)
    for mixed_sequence in _first_fit_decreasing(
        [piece for sequence in open_sequences.values() for piece in sequence], capacity
    ):
        yield 0, mixed_sequence


def _first_fit_decreasing(pieces: list[_Piece], capacity: int) -> list[list[_Piece]]:
    sequences: list[list[_Piece]] = []
    for piece in sorted(pieces, key=lambda piece: -piece.length):
        for sequence in sequences:
            if sum(other.length for other in sequence) + piece.length <= capacity:
                sequence.append(piece)
                break
        else:
            sequences.append([piece])
    return sequences


def _assign_sequence_offsets(
    sequences: Iterable[tuple[int, list[_Piece]]], base_id: int
) -> Iterator[tuple]:
    for sequence_id, (size_class, pieces) in enumerate(sequences, base_id):
        offset = 0
        for piece in pieces:
            yield *piece, sequence_id, offset, size_class
            offset += piece.length
