"""Pack documents into training sequences of multiple context lengths (based on Yao et al., 2025).

Each task packs its own partition in batches of a few megabytes, without a shuffle:

1. Assign each document to the shortest tier that fits it, splitting oversized documents first.
2. Pack each tier using best-fit decreasing, from the longest tier to the shortest.
3. Fill remaining capacity from the shorter tiers, using whole documents while they fit and then
   splitting one, so that sequences are full. Carry any remainder over to the next batch.
4. Group sequences of the same tier and similar attention cost into training steps, and load-balance
   each step across devices to avoid stragglers.
"""

import os
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, batched, count, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import split_batches_by_bytes
from tillhouse.llm.documents import select_id_and_text
from tillhouse.llm.tokenizing import TokenizerFile

CONTEXT_TIERS = (512, 1024, 2048)

_SEQUENCE_SCHEMA = """
    sequence_id long, context long, step_id long, device long, ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>
"""
_LENGTH = attrgetter("length")
_GAP = attrgetter("gap")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike,
    eos_id: int,
    tiers: Sequence[int] = CONTEXT_TIERS,
    devices: int = 8,
) -> DataFrame:
    """Tokenize and pack all documents, appending ``eos_id`` to each. Return one row per sequence.

    Each row has a unique ``sequence_id``, its tier's ``context`` length, a ``step_id``, a ``device``,
    the token ``ids`` (binary, little-endian uint32) and the document ``pieces`` they came from.
    In each step, the token count per device equals the longest tier's context length. Each input
    partition produces at most one underfilled sequence and at most one incomplete step per tier.

    Every token belongs to exactly one piece. Null or empty text yields only the EOS token, and long
    text is split as needed. Rows with null or duplicate IDs are still packed, and length ties are
    broken by document ID. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if min(tiers, default=0) < 1 or devices < 1:
        raise ValueError("packing needs a device and tiers of at least one token")
    texts_df = select_id_and_text(docs)
    tokenizer = TokenizerFile.at(tokenizer_path)
    schema = to_arrow_schema(StructType.fromDDL(_SEQUENCE_SCHEMA))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(tiers, devices, first_id=TaskContext.get().partitionId() << 32)
        for batch in split_batches_by_bytes(batches):
            token_ids, offsets = tokenizer.encode(batch["text"], eos_id)
            tokenized_docs = zip(
                batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
            )
            packer.pack(
                [
                    _Piece(doc_id, 0, len(tokens), tokens)
                    for doc_id, tokens in tokenized_docs
                ]
            )
            yield pa.RecordBatch.from_pylist(list(packer.steps()), schema)
        yield pa.RecordBatch.from_pylist(list(packer.last_steps()), schema)

    # Sort for determinism, so that a retried task produces the same sequences.
    return texts_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, _SEQUENCE_SCHEMA
    )


def explode_sequence_pieces(sequences_df: DataFrame) -> DataFrame:
    """Return one row per piece, with its fields, its token ``ids`` and the other sequence columns.

    A piece covers ``length`` tokens from position ``start`` of document ``doc_id``, which has
    ``doc_tokens`` tokens in total. ``offset`` is the piece's position in its sequence.
    """
    pieces_df = sequences_df.select("*", F.inline("pieces")).drop("pieces")
    return pieces_df.withColumn(
        "ids", F.substr("ids", 4 * F.col("offset") + 1, 4 * F.col("length"))
    )


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    document: np.ndarray

    def part(self, offset: int, max_length: int) -> "_Piece":
        return _Piece(
            self.doc_id,
            self.start + offset,
            min(max_length, self.length - offset),
            self.document,
        )

    def cut(self, max_length: int) -> list["_Piece"]:
        return [
            self.part(offset, max_length)
            for offset in range(0, self.length, max_length)
        ]


@dataclass
class _Sequence:
    gap: int
    pieces: list[_Piece] = field(default_factory=list)
    # Attention does not cross piece boundaries, so its cost is quadratic in each piece's length.
    cost: int = 0

    def add(self, piece: _Piece) -> None:
        self.pieces.append(piece)
        self.gap -= piece.length
        self.cost += piece.length**2

    def columns(self) -> dict:
        offsets = accumulate(map(_LENGTH, self.pieces), initial=0)
        return {
            "ids": b"".join(
                token_ids[start : start + length]
                for _, start, length, token_ids in self.pieces
            ),
            "pieces": [
                (piece.doc_id, piece.start, piece.length, len(piece.document), offset)
                for piece, offset in zip(self.pieces, offsets)
            ],
        }


class _Packer:
    """Per-task packer. Between batches it buffers under one sequence, plus under one step per tier."""

    def __init__(self, tiers: Sequence[int], devices: int, first_id: int) -> None:
        self._tiers = sorted(set(tiers), reverse=True)
        self._devices = devices
        self._sequence_ids = count(first_id)
        self._step_ids = count(first_id)
        self._left_over: list[_Piece] = []
        self._packed: dict[int, list[_Sequence]] = {tier: [] for tier in self._tiers}

    def pack(self, documents: list[_Piece]) -> None:
        """Pack a batch of documents into full sequences and buffer the remainder."""
        pending = self._left_over + documents
        for tier, next_tier in pairwise([*self._tiers, 0]):
            pending = sorted(
                (chunk for piece in pending for chunk in piece.cut(tier)), key=_LENGTH
            )
            tier_start = bisect_right(pending, next_tier, key=_LENGTH)
            full_sequences, pending = _fill_gaps(
                _pack_best_fit_decreasing(pending[tier_start:], tier),
                pending[:tier_start],
            )
            self._packed[tier] += full_sequences
        self._left_over = pending

    def steps(self, partial: bool = False) -> Iterator[dict]:
        """Yield packed sequences as rows, emitting only complete steps unless ``partial`` is set."""
        for tier, sequences in self._packed.items():
            sequences_per_step = self._devices * (self._tiers[0] // tier)
            num_ready = (
                len(sequences)
                if partial
                else len(sequences) // sequences_per_step * sequences_per_step
            )
            self._packed[tier] = sequences[num_ready:]
            for step in batched(
                sorted(sequences[:num_ready], key=attrgetter("cost"))[::-1],
                sequences_per_step,
            ):
                step_fields = {"context": tier, "step_id": next(self._step_ids)}
                for device, sequence in self._deal(step):
                    sequence_fields = {
                        "sequence_id": next(self._sequence_ids),
                        "device": device,
                    }
                    yield step_fields | sequence_fields | sequence.columns()

    def last_steps(self) -> Iterator[dict]:
        """Flush all buffered pieces and sequences, including incomplete steps."""
        self._packed[self._tiers[-1]] += _pack_best_fit_decreasing(
            self._left_over, self._tiers[-1]
        )
        return self.steps(partial=True)

    def _deal(self, step: Sequence[_Sequence]) -> Iterator[tuple[int, _Sequence]]:
        """Assign one sequence per device each round, the costliest to the least-loaded device."""
        loads = [0] * self._devices
        for round_sequences in batched(step, self._devices):
            for device, sequence in zip(
                sorted(range(self._devices), key=loads.__getitem__), round_sequences
            ):
                loads[device] += sequence.cost
                yield device, sequence


def _pack_best_fit_decreasing(
    ascending_pieces: list[_Piece], context_length: int
) -> list[_Sequence]:
    """Place each piece, longest first, in the smallest gap that fits. Return sequences fullest first."""
    sequences: list[_Sequence] = []
    for piece in reversed(ascending_pieces):
        index = bisect_left(sequences, piece.length, key=_GAP)
        sequence = (
            sequences.pop(index)
            if index < len(sequences)
            else _Sequence(context_length)
        )
        sequence.add(piece)
        insort(sequences, sequence, key=_GAP)
    return sequences


def _fill_gaps(
    sequences: list[_Sequence], fillers: list[_Piece]
) -> tuple[list[_Sequence], list[_Piece]]:
    """Fill gaps from ``fillers`` (sorted shortest first); return full sequences and unused pieces.

    When the fillers run out, the emptiest sequence is unpacked to fill the others.
    """
    num_full = 0
    while num_full < len(sequences):
        sequence = sequences[num_full]
        if not sequence.gap:
            num_full += 1
        elif not fillers:
            fillers = sorted(sequences.pop().pieces, key=_LENGTH)
        else:
            piece = fillers.pop(
                max(0, bisect_right(fillers, sequence.gap, key=_LENGTH) - 1)
            )
            if piece.length > sequence.gap:
                insort(fillers, piece.part(sequence.gap, piece.length), key=_LENGTH)
            sequence.add(piece.part(0, sequence.gap))
    return sequences, fillers
