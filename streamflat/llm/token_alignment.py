"""Aligning the tokens that two tokenizers cut the same texts into.

Both cover a text's bytes without gaps.  All tokens of a batch are sorted by their
start, and the running maximum of their ends tells where groups break: where a
token starts at or behind everything before it, both tokenizers cut.  Within a
group, tokens whose bytes overlap are linked; how often two ids are linked in the
whole corpus tells which ids stand for each other.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from streamflat.llm.byte_pairs import BytePairEncoder
from streamflat.llm.pieces import SPACE
from streamflat.llm.tables import keep, read_corpus

CHUNK_CHARACTERS = 1 << 19  # texts aligned at once in a task, but for longer single ones
BROADCAST_PAIRS = 1_000_000  # more pairs of ids are joined by a shuffle

ALIGNED = pa.schema([("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
                     ("groups", pa.large_string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group of every token, all of A before all of B, and the linked tokens of A and B.

    Tokens of either side follow each other without gaps and end at the given bytes.
    """
    starts = np.concatenate([[0], a_ends[:-1], [0], b_ends[:-1]]) if len(a_ends) else a_ends
    ends = np.concatenate([a_ends, b_ends])
    from_b = np.repeat([False, True], [len(a_ends), len(b_ends)])
    order = np.lexsort((from_b, starts))
    starts, reached = starts[order], np.maximum.accumulate(ends[order])
    breaks = np.ones(len(order), bool)
    breaks[1:] = starts[1:] >= reached[:-1]
    # A and B both start a group, so the second of the two is no break of its own.
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(breaks) - 1
    # From one start to the next, the latest tokens of A and B lie over each other.
    latest_a = np.maximum.accumulate(np.where(from_b[order], -1, order))
    latest_b = np.maximum.accumulate(np.where(from_b[order], order - len(a_ends), -1))
    last = np.ones(len(order), bool)
    last[:-1] = starts[1:] > starts[:-1]
    return group, latest_a[last], latest_b[last]


class Aligner:
    """Aligns byte pairs (A) of a space and the text with pieces (B) of the text."""

    def __init__(self, ranks: bytes, model: bytes):
        self.byte_pairs = BytePairEncoder(ranks).encoding
        self.pieces = SentencePieceProcessor(model_proto=model)
        self.a_bytes = [self.byte_pairs.decode_single_token_bytes(i) for i in range(self.byte_pairs.n_vocab)]
        size = self.pieces.vocab_size()
        self.b_bytes = [bytes([int(self.pieces.id_to_piece(i)[3:-1], 16)]) if self.pieces.is_byte(i)
                        else self.pieces.id_to_piece(i).replace(SPACE, " ").encode() for i in range(size)]
        self.a_sizes, self.b_sizes = (np.fromiter(map(len, side), np.int64, len(side)) for side in (self.a_bytes, self.b_bytes))
        # Decimal digits of every id, and which of them are no leading zeros.
        ids = np.arange(max(len(self.a_bytes), size))
        width = len(str(ids[-1]))
        self.digits = np.char.zfill(ids.astype(str), width).astype(f"S{width}").view(np.uint8).reshape(-1, width)
        self.written = np.arange(width) >= width - np.char.str_len(ids.astype(str))[:, None]

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both sides; none for texts that either side doesn't reproduce."""
        spaced = [" " + text if text else "" for text in texts]
        a = self.byte_pairs.encode_ordinary_batch(spaced, num_threads=1)
        b = self.pieces.encode([text or "" for text in texts], num_threads=1)
        for i, text in enumerate(spaced):
            whole = text.encode()
            if b"".join(map(self.a_bytes.__getitem__, a[i])) != whole or b"".join(map(self.b_bytes.__getitem__, b[i])) != whole:
                a[i], b[i] = [], []
        return a, b

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """The columns of ALIGNED for every text."""
        sides = self.encode(texts)
        n_a, n_b = (np.fromiter(map(len, side), np.int64, len(texts)) for side in sides)
        a, b = (np.fromiter((i for ids in side for i in ids), np.int64, n.sum()) for side, n in zip(sides, (n_a, n_b)))
        group, link_a, link_b = overlaps(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]))
        owner_a, rows = np.repeat(np.arange(len(texts)), n_a), np.arange(len(texts) + 1)
        group_a = group[:len(a)]
        n_groups = np.bincount(owner_a[np.flatnonzero(np.diff(group_a, prepend=-1))], minlength=len(texts))
        owner = owner_a[link_a]

        # Links of a text between the same two ids become one pair with a count.
        links = np.sort(owner * (len(self.a_bytes) * len(self.b_bytes)) + a[link_a] * len(self.b_bytes) + b[link_b])
        first = np.flatnonzero(np.diff(links, prepend=-1))
        pair_owner, pairs = np.divmod(links[first], len(self.a_bytes) * len(self.b_bytes))
        offsets = np.searchsorted(pair_owner, rows).astype(np.int32)
        times = np.diff(first, append=len(links))
        return [pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(np.bincount(owner, minlength=len(texts))),
                self.written_groups(np.concatenate([a, b]), group, len(a), n_a + n_b),
                pa.ListArray.from_arrays(offsets, pairs), pa.ListArray.from_arrays(offsets, times)]

    def written_groups(self, ids: np.ndarray, group: np.ndarray, n_a: int, tokens: np.ndarray) -> pa.Array:
        """Every text's groups as `a1,a2|b1;a3|b2,b3`, in decimal ids."""
        side = group * 2
        side[n_a:] += 1
        order = np.argsort(side, kind="stable")
        ids, side = ids[order], side[order]
        changes = np.diff(side, append=-1) != 0
        width = self.digits.shape[1]
        text = np.empty((len(ids), width + 1), np.uint8)
        text[:, :width] = self.digits[ids]
        text[:, width] = np.where(changes, np.where(side % 2 == 0, ord("|"), ord(";")), ord(","))
        shown = np.ones(text.shape, bool)
        shown[:, :width] = self.written[ids]
        last = np.cumsum(tokens)
        shown[last[tokens > 0] - 1, width] = False
        ends = np.concatenate([[0], np.cumsum(shown.sum(axis=1))])[np.concatenate([[0], last])]
        return pa.LargeStringArray.from_buffers(len(tokens), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(text[shown]))


@lru_cache(maxsize=1)
def aligner_of(ranks: bytes, model: bytes) -> Aligner:
    """The process's aligner for the content of two vocabulary files."""
    return Aligner(ranks, model)


def chunks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about CHUNK_CHARACTERS together."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= CHUNK_CHARACTERS:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def aligned_texts(docs: DataFrame, byte_pairs: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's tokens under both vocabularies, aligned.

    One row per row of `docs`: the id column; `n_a`, `n_b`, `n_groups` and `n_links`;
    `groups`, the ids of each group as `a1,a2|b1;a3|b2,b3`; and `pairs` with `times`,
    the text's linked pairs of ids (A's id times the size of B's vocabulary, plus
    B's id) and how many of its links join them.  Null and empty texts, and
    texts that one of the vocabularies changes, have no tokens: zeros, '' and empty
    lists.  Names of special tokens are plain text.  Texts of any length are
    aligned whole; repeated rows are aligned one by one.  Other columns of `docs`
    are not read, and an empty table gives an empty one.
    """
    with open(byte_pairs, "rb") as ranks_file, open(pieces, "rb") as model_file:
        ranks, model = ranks_file.read(), model_file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, stop in chunks(texts):
                columns = aligner_of(ranks, model).align(texts[start:stop])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), *(c.cast(t) for c, t in zip(columns, OUTPUT))],
                                                 names=[id_col, *ALIGNED.names])

    key_type = docs.schema[id_col].dataType.simpleString()
    columns = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {key_type}, {columns}")


# Spark takes strings with 32-bit offsets unless told otherwise.
OUTPUT = [pa.string() if field.type == pa.large_string() else field.type for field in ALIGNED]


def with_link_counts(aligned: DataFrame, pieces: str, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Add `n_best` and `count_sum` to a table as `aligned_texts` returns it, and
    leave out its lists.

    A pair's count is the number of links of all texts between its two ids.
    `count_sum` adds it up over a text's links; `n_best` counts the links whose
    pair has the highest count of its id in B, ties included.  Counts are broadcast
    if there are at most `broadcast_pairs` pairs, else joined by a shuffle.
    """
    b_size = SentencePieceProcessor(model_file=pieces).vocab_size()
    rows = keep(aligned.withColumn("_text", F.monotonically_increasing_id()), "aligned")
    links = rows.select("_text", F.inline(F.arrays_zip("pairs", "times")))
    totals = keep(links.groupBy("pairs").agg(F.sum("times").alias("links")), "link-counts")
    best = totals.groupBy((F.col("pairs") % b_size).alias("b")).agg(F.max("links").alias("most"))
    counts = (totals.join(F.broadcast(best), totals["pairs"] % b_size == best["b"])  # one row per id of the vocabulary
              .select("pairs", "links", (F.col("links") == F.col("most")).alias("is_best")))
    counted = links.join(F.broadcast(counts) if totals.count() <= broadcast_pairs else counts, "pairs")
    sums = counted.groupBy("_text").agg(F.sum(F.when(F.col("is_best"), F.col("times"))).alias("n_best"),
                                        F.sum(F.col("links") * F.col("times")).alias("count_sum"))
    return rows.join(sums, "_text", "left").drop("_text", "pairs", "times").fillna(0, ["n_best", "count_sum"])


def aligned_documents(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two vocabularies fit together in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    pieces = os.path.join(folder, "piece_bpe_32k.model")
    aligned = aligned_texts(read_corpus(spark, base), os.path.join(folder, "byte_bpe_50k.tiktoken"), pieces)
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    digested = aligned.withColumn("groups_sha256", digest).drop("groups")
    return with_link_counts(digested, pieces).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
