"""Packing of tokenized documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of
squared piece lengths). Pieces are placed longest first. Of the open sequences that
can take a piece under every capacity, the one whose weighted residual capacities
would have the smallest norm afterwards gets it.

Tokenizing is one pass over the texts. Pieces are then dealt out by a hash of their
document and packed in blocks of several thousand, each block by itself: a block
leaves at most a sequence or so badly filled, and no task needs more than one block
in memory, whatever the size of the table.

Where a stored table holds the documents in an order that matters, it is packed as it is
read, without a shuffle. Blocks are then made of neighbours and sequences are numbered
in that order: no piece moves further than its own block.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlens.llm.tables import documents, extended

SEQUENCE = 2048
END_OF_TEXT = 0
SPECIAL = "<|endoftext|>"  # the vocabulary's last entry, one token wherever it stands in a text
DOCUMENTS = 64  # in a sequence that is packed in order; more, tiny ones would leave little to learn from
BLOCK = 8192  # pieces packed together

# How the vocabulary splits text before merging bytes. The second form gives the same
# pieces for texts without two white-space characters in a row, at twice the speed.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
SPLIT = _WORDS + r"|\s+(?!\S)|\s+"
SPLIT_SINGLE_SPACED = _WORDS + r"|\s+"
_SPACES = re.compile(r"\s\s")

PIECES = "piece int, start long, length long, ids binary"
Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@cache
def _encoders(ranks: bytes) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    table = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
    return tuple(tiktoken.Encoding(name, pat_str=split, mergeable_ranks=table, special_tokens={SPECIAL: len(table)})
                 for name, split in (("any", SPLIT), ("single-spaced", SPLIT_SINGLE_SPACED)))


def vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The merge ranks of a byte-level vocabulary; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def token_ids(text: str | None, ranks: bytes) -> np.ndarray:
    """Token ids of a text; the special token is recognised in it."""
    if not text:
        return np.zeros(0, "<u4")
    exact, quick = _encoders(ranks)
    if SPECIAL in text:
        ids = exact.encode(text, allowed_special="all")
    else:
        ids = (exact if _SPACES.search(text) else quick).encode_ordinary(text)
    return np.frombuffer(array("I", ids), "<u4")


def _cutter(ranks: bytes, most: int, end: int) -> Step:
    """Tokenizes and cuts the texts in the last column; the other columns are kept with every piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows, pieces, starts, lengths, ids = [], [], [], [], []
                for row, value in enumerate(part.column(part.num_columns - 1)):
                    tokens = np.append(token_ids(value.as_py(), ranks), np.uint32(end)).astype("<u4")
                    cuts = [0, *range(len(tokens) % most or most, len(tokens), most), len(tokens)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(a)
                        lengths.append(b - a)
                        ids.append(tokens[a:b].tobytes())
                of = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [*(column.take(of) for column in part.columns[:-1]), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())], [*part.schema.names[:-1], "piece", "start", "length", "ids"])

    return run


def token_pieces(df: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text", most: int = SEQUENCE,
                 end: int = END_OF_TEXT) -> DataFrame:
    """Tokenize every text, close it with ``end`` and cut those above ``most`` tokens.

    Returns ``key``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit).
    Of a cut text the first piece takes the remainder, all others are full. A null or
    empty text is the closing token alone.
    """
    source = df.select(key, text)
    return source.mapInArrow(_cutter(ranks, most, end), extended(df.select(key), PIECES))


def best_fit(lengths: np.ndarray, tokens: int, most_documents: int, attention: int,
             weights: tuple[float, float, float] = (1.0, 1e-3, 1e-3)) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece of one block."""
    capacity = np.array([tokens, most_documents, attention], float)
    scale = np.array(weights) / capacity
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left = np.empty((len(lengths), 3))
    owner = np.empty(len(lengths), np.int64)  # the number of each open sequence
    opened = made = 0
    for piece in order:
        need = np.array([lengths[piece], 1, float(lengths[piece]) ** 2])
        after = left[:opened] - need
        norm = np.where((after >= 0).all(axis=1), np.square(after * scale).sum(axis=1), np.inf)
        best = int(norm.argmin()) if opened else 0
        if not opened or norm[best] == np.inf:
            best, opened, made = opened, opened + 1, made + 1
            left[best], owner[best] = capacity, made - 1
        sequence[piece], offset[piece] = owner[best], tokens - left[best, 0]
        left[best] -= need
        if left[best].min() <= 0:  # full: the last open sequence takes its place
            opened -= 1
            left[best], owner[best] = left[opened], owner[opened]
    return sequence, offset


def _numbers(places: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """One number for every piece that follows the place of its document (file above 33 bits for the row) and then the piece."""
    files, rows = places >> 33, places & (1 << 33) - 1
    if files.max() >= 1 << 18 or rows.max() >= 1 << 25:
        raise ValueError("sequences can be numbered for up to 2^18 files of up to 2^25 documents")
    return files << 45 | rows << 20 | pieces  # a text of 2 GB has fewer than 2^20 pieces


def _packer(length: int, tokens: int, most_documents: int, attention: int, place: int | None = None) -> Step:
    """Packs pieces in blocks as they come; column ``length`` holds their lengths.

    With a column ``place``, followed by that of the piece, a sequence has the number of its longest piece.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: list[pa.RecordBatch] = []

        def block(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            nonlocal number
            lengths = rows.column(length).to_numpy()
            if len(lengths) and (lengths.max() > tokens or int(lengths.max()) ** 2 > attention):
                raise ValueError(f"a piece of {lengths.max()} tokens fits no sequence")
            sequence, offset = best_fit(lengths, tokens, most_documents, attention)
            if place is None:
                ids = sequence + number
                number += int(sequence.max()) + 1
            else:
                numbers, first = _numbers(rows.column(place).to_numpy(), rows.column(place + 1).to_numpy().astype(np.int64)), offset == 0
                of = np.empty(int(sequence.max()) + 1, np.int64)
                of[sequence[first]] = numbers[first]
                ids = of[sequence]
            yield from rows.append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offset)).combine_chunks().to_batches()

        for batch in batches:
            held.append(batch)
            while sum(b.num_rows for b in held) >= BLOCK:
                table = pa.Table.from_batches(held)
                yield from block(table.slice(0, BLOCK))
                held = table.slice(BLOCK).to_batches()
        if held and sum(b.num_rows for b in held):
            yield from block(pa.Table.from_batches(held))

    return run


def pack(pieces: DataFrame, key: str = "doc_id", tokens: int = SEQUENCE, most_documents: int | None = None,
         attention: int | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (``key``, ``piece``, ``length`` and any other columns).

    Without further limits a sequence may hold ``tokens`` documents and the attention cost
    of one full piece, which no sequence exceeds. A piece that breaks a capacity by itself is
    an error. Offsets in a sequence have no gaps. Rows of equal ids and pieces are all placed.
    """
    most_documents, attention = most_documents or tokens, attention or tokens ** 2
    kept = pieces.drop("sequence_id", "offset")
    dealt = kept.repartition(F.xxhash64(key, "piece")).sortWithinPartitions(F.xxhash64(key, "piece"), key, "piece")
    run = _packer(kept.columns.index("length"), tokens, most_documents, attention)
    return dealt.mapInArrow(run, extended(kept, "sequence_id long, offset long"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of at most 2048 tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    """
    pieces = token_pieces(documents(spark, folder), vocabulary()) \
        .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces)


def packed_sequences(docs: DataFrame, place: Column | None = None) -> DataFrame:
    """Every piece of every document with its token ids and its place in a training sequence.

    Documents are packed with their neighbours as they are read, and ``sequence_id`` follows their
    order. ``place`` tells it: ``stored_place()`` for a table that was written in order; by default it
    is the order in which Spark reads the rows. A sequence holds at most DOCUMENTS documents.
    """
    place = F.monotonically_increasing_id() if place is None else place
    placed = docs.select("doc_id", place.alias("place"), "text")
    cut, packed = _cutter(vocabulary(), SEQUENCE, END_OF_TEXT), _packer(4, SEQUENCE, DOCUMENTS, SEQUENCE ** 2, place=1)
    # Both steps in one worker: two would hold twice the memory.
    return placed.mapInArrow(lambda batches: packed(cut(batches)),
                             extended(placed.select("doc_id", "place"), f"{PIECES}, sequence_id long, offset long")).drop("place")
