"""Packing tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full pieces, with the remainder
first, so that only one piece of each document needs a partner.  Pieces are then
packed by the sum-of-squares rule: a piece goes where the sum, over all
residual gaps, of the squared number of open sequences with that gap becomes
smallest.  Keeping those counts even keeps a gap of every size at hand, so
nearly every sequence ends up full.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamflat.llm.byte_pairs import encoder_of
from streamflat.llm.tables import keep, read_corpus

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2
PIECES_PER_SHARD = 20_000

PIECE_FIELDS = "piece int, start long, length long, ids binary"


def cut_lengths(n_tokens: int, capacity: int) -> tuple[int, ...]:
    """Piece lengths of a document: the remainder first, then full pieces."""
    full, rest = divmod(n_tokens, capacity)
    return ((rest,) if rest else ()) + (capacity,) * full


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_LENGTH,
                 end_id: int = END_OF_DOCUMENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every text and cut it into pieces of at most `capacity` tokens.

    One row per piece: the id column, `piece` (from 0), `start` (the document's
    tokens before it), `length` and `ids` (the token ids as little-endian
    unsigned 32-bit integers).  Each document ends with `end_id`; a null or
    empty text is that one token.  Other columns of `docs` are not read.
    """
    with open(vocabulary, "rb") as f:
        ranks = f.read()
    end = end_id.to_bytes(4, "little")
    schema = pa.schema([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(ranks)
        for batch in batches:
            rows, pieces = [], []
            for row, ids in enumerate(encoder.encode([text or "" for text in batch.column(1).to_pylist()])):
                ids += end
                at = 0
                for k, length in enumerate(cut_lengths(len(ids) // 4, capacity)):
                    rows.append(row)
                    pieces.append((k, at, length, ids[4 * at:4 * (at + length)]))
                    at += length
            columns = [pa.array(c, t) for c, t in zip(zip(*pieces), schema.types)] if pieces else [pa.array([], t) for t in schema.types]
            keys = batch.column(0).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([keys, *columns], names=[id_col, *schema.names])

    key_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(tokenize, f"`{id_col}` {key_type}, {PIECE_FIELDS}")


def sum_of_squares_bins(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces, in the order given, by the sum-of-squares rule.

    Returns each piece's bin (from 0) and its offset there.  A piece goes to the
    open bin that leaves the smallest sum of squared counts of bins per gap; ties
    go to the smallest gap, and a bin is opened only when the piece fits none.
    Moving a bin from gap g to g - s changes the sum by 2 * (N[g - s] - N[g] + 1);
    gap 0 is closed and never counts.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    counts = np.zeros(capacity + 1, np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    opened = 0
    for i, size in enumerate(lengths.tolist()):
        there = counts[size:capacity]
        gap = capacity
        if there.any():
            change = np.where(there > 0, 2 * (counts[:capacity - size] - there + 1), np.iinfo(np.int64).max)
            change[0] -= there[0] > 0
            gap = int(change.argmin()) + size
        if gap == capacity:
            target, opened = opened, opened + 1
        else:
            target = waiting[gap].pop()
            counts[gap] -= 1
        bins[i], offsets[i] = target, capacity - gap
        if gap > size:
            counts[gap - size] += 1
            waiting[gap - size].append(target)
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, id_col: str = "doc_id") -> DataFrame:
    """Give every piece a place: its `sequence_id` and its `offset` there.

    `pieces` holds the id column, `piece` and `length` (1 to `capacity`) and any
    other columns, which are carried along.  Pieces are dealt by hash into shards
    of about PIECES_PER_SHARD, enough for each shard to fill its sequences; the
    longest are placed first.  Repeated rows are packed like any others.
    """
    pieces = keep(pieces, "pieces")
    shards = -(-pieces.count() // PIECES_PER_SHARD) or 1

    def place(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["length", id_col, "piece"], ascending=[False, True, True], kind="stable")
        bins, offsets = sum_of_squares_bins(shard["length"].to_numpy(), capacity)
        return shard.assign(sequence_id=bins + (shard.pop("shard").to_numpy() << 32), offset=offsets)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64(id_col, "piece"), F.lit(shards)))
    return dealt.groupBy("shard").applyInPandas(place, f"{schema}, sequence_id long, offset long")


def packed(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Tokenise and pack documents; pieces carry a checksum in place of their ids."""
    pieces = token_pieces(docs, vocabulary)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences,
    with a checksum of its token ids."""
    return packed(read_corpus(spark, base), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
