"""Token ids of documents in compact binary files, in the order of the documents' ids.

Ids are replaced by their rank by frequency, so that common tokens are small numbers.
A rank takes one to four bytes, as few as it needs; its length is kept apart, four
lengths to a control byte.  A reader looks the lengths up in a table, and their
running sum tells where every rank lies, so numpy decodes whole blocks at once.

A file holds, with all numbers little-endian:

- MAGIC, the size of the vocabulary (4 bytes) and its ids by falling frequency (4 bytes each);
- blocks, each with the numbers of documents, tokens and data bytes (8 bytes each),
  the documents' ids (8 bytes each), whether each id is missing (1 byte each), their
  numbers of tokens (8 bytes each), the control bytes and the data bytes.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamflat.llm.byte_pairs import make_room
from streamflat.llm.tables import keep, read_corpus
from streamflat.session import work_path

MAGIC = b"TOKENS1\n"
BLOCK = struct.Struct("<3Q")
BLOCK_TOKENS = 1 << 20  # a block ends with the document that reaches this
FILE_TOKENS = 1 << 24
END_OF_DOCUMENT = 1
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# Words of Latin, Greek, Cyrillic, Hebrew, Arabic and Korean letters that stay single letters when normalised and lower-cased.
LETTERS = re.compile("^[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f\u0388-\u038a\u038e-\u03a1\u03a3-\u03f5"
                     "\u0400-\u0481\u048a-\u052f\u05d0-\u05ea\u0620-\u064a\uac00-\ud7a3]+$")

# Lengths of the four ranks that each control byte describes, and the bits of a rank of each length.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
BITS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


class WordEncoder(dict):
    """Encodes texts with a vocabulary that drops white space and case, encodes letters
    apart from the punctuation behind them, and marks where a part ends.

    As a dict, it caches the packed ids of parts: the letters of words, their
    punctuation, and whole words of any other form.  None depends on what stands around it.
    """

    def __init__(self, vocabulary: bytes, id_type: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        self.tokenizer, self.id_type = Tokenizer.from_buffer(vocabulary), np.dtype(id_type)
        self.ends_part = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(self.tokenizer.get_vocab_size())])

    def library_ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, self.id_type) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, parts: list[str]) -> None:
        """Encode parts into the cache."""
        # The library is faster on one long text than on many short ones.
        letters = [part for part in parts if LETTERS.match(part)]
        ids, = self.library_ids([" ".join(letters)])
        content, cuts = ids.tobytes(), [0, *((np.flatnonzero(self.ends_part[ids]) + 1) * self.id_type.itemsize).tolist()]
        self.update((part, content[a:b]) for part, a, b in zip(letters, cuts[:-1], cuts[1:], strict=True))
        others = [part for part in parts if part not in self]
        self.update((part, ids.tobytes()) for part, ids in zip(others, self.library_ids(others)))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed token ids of every text.  Arrow splits the texts and finds the
        distinct parts, so that Python handles each of them once."""
        split = pc.split_pattern(pc.replace_substring(pa.array([text or "" for text in texts], pa.string()), "\n", " "), " ")
        words = split.values
        letters = pc.ascii_rtrim(words, PUNCTUATION)
        parted = pc.match_substring_regex(letters, LETTERS.pattern)
        words = pc.if_else(parted, pc.ascii_lower(words), words)
        # Every word is two parts: letters and punctuation, or all of it and nothing.
        starts = np.frombuffer(words.buffers()[1], np.int32)[:len(words) + 1]
        cuts = np.repeat(starts, 2)[:-1]
        cuts[1::2] += pc.binary_length(pc.if_else(parted, letters, words)).to_numpy()
        parts = pa.StringArray.from_buffers(2 * len(words), pa.py_buffer(cuts), words.buffers()[2]).dictionary_encode()
        needed = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        make_room(self, needed)
        self.learn([part for part in needed if part not in self])
        ids = pa.array(map(self.__getitem__, needed), pa.binary()).take(parts.indices)
        _, ends, content = ids.buffers()
        ends = np.frombuffer(ends, np.int32)[2 * split.offsets.to_numpy()].tolist()
        return [content[a:b].to_pybytes() for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def encoder_of(vocabulary: bytes, id_type: str) -> WordEncoder:
    """The process's encoder for a vocabulary file's content."""
    return WordEncoder(vocabulary, id_type)


def token_ids(docs: DataFrame, vocabulary: str, end_id: int = END_OF_DOCUMENT, id_type: str = "<u4",
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id` (long) and `ids` of every text: its token ids and `end_id`, packed as
    numbers of `id_type`.  A null or empty text has `end_id` only.  Other columns of
    `docs` are not read."""
    with open(vocabulary, "rb") as file:
        content = file.read()
    end = np.array([end_id], id_type).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [found + end for found in encoder_of(content, id_type).encode(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, "doc_id long, ids binary")


def id_counts(encoded: DataFrame, id_type: str) -> list[tuple[int, int]]:
    """(id, number of tokens) by falling frequency, for the ids that occur.

    The vocabulary bounds the result; tasks count their own tokens first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), id_type), minlength=len(total))
            found[:len(total)] += total
            total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], names=["id", "n"])

    counts = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return sorted(((r.id, r.n) for r in counts.collect()), key=lambda r: (-r[1], r[0]))


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of ranks (unsigned 32-bit integers)."""
    lengths = 1 + (ranks > BITS[1]).astype(np.uint8) + (ranks > BITS[2]) + (ranks > BITS[3])
    codes = np.zeros((-(-len(ranks) // 4), 4), np.uint8)
    codes.reshape(-1)[:len(ranks)] = lengths - 1
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < lengths[:, None]]
    return control.tobytes(), data.tobytes()


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The `n` ranks that `encode_ranks` wrote."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    # Four bytes from every place of the data, of which a rank takes the first ones.
    words = np.ndarray(len(data) + 1, "<u4", data + bytes(4), strides=(1,))
    return words[np.cumsum(lengths) - lengths] & BITS[lengths]


def block(keys: list[int | None], ids: list[np.ndarray], ranks: np.ndarray) -> bytes:
    """A block of documents; `ranks` has the rank of every id."""
    sizes = np.fromiter(map(len, ids), "<u8", len(ids))
    control, data = encode_ranks(ranks[np.concatenate(ids)])
    missing = np.array([key is None for key in keys], np.uint8)
    return b"".join([BLOCK.pack(len(keys), int(sizes.sum()), len(data)), np.array([key or 0 for key in keys], "<i8").tobytes(),
                     missing.tobytes(), sizes.tobytes(), control, data])


def write_files(encoded: DataFrame, folder: str, id_type: str = "<u4", file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Write documents, as `token_ids` returns them for `id_type`, to files below `folder`.

    Documents lie in ascending order of their ids, within and across files; a
    missing id comes first, and rows that repeat an id are all kept.  Returns one row
    per file: `path`, `start` (the tokens in all files before it) and `tokens`.  A
    task that is run again writes a new file, and only files of tasks that
    succeeded are listed.
    """
    encoded = keep(encoded, "token-ids")
    counts = id_counts(encoded, id_type)
    by_rank = np.array([i for i, _ in counts], "<u4")
    ranks = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, out, tokens = f"{uuid.uuid4().hex}.tokens", None, 0
        keys, ids, held = [], [], 0

        def flush() -> None:
            nonlocal out, keys, ids, held
            if out is None:
                out = store.open_output_stream(f"{root}/{name}", compression=None)
                out.write(MAGIC + struct.pack("<I", len(by_rank)) + by_rank.tobytes())
            out.write(block(keys, ids, ranks))
            keys, ids, held = [], [], 0

        for batch in batches:
            for key, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                keys.append(key)
                ids.append(np.frombuffer(found, id_type))
                held += len(ids[-1])
                tokens += len(ids[-1])
                if held >= BLOCK_TOKENS:
                    flush()
        if keys:
            flush()
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "path": [f"{folder}/{name}"], "tokens": [tokens]})

    order = [F.asc_nulls_first("doc_id"), F.asc("_tie")]
    parts = -(-sum(n for _, n in counts) // file_tokens) or 1
    ordered = (encoded.withColumn("_tie", F.xxhash64("ids")).repartitionByRange(parts, *order).sortWithinPartitions(*order)
               .select("doc_id", "ids"))
    files = keep(ordered.mapInArrow(write, "part long, path string, tokens long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row per file
    return files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"), "tokens")


def read_blocks(file) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Documents' ids, numbers of tokens and all token ids, block by block."""
    if file.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a file of token ids")
    by_rank = np.frombuffer(file.read(4 * struct.unpack("<I", file.read(4))[0]), "<u4")
    while head := file.read(BLOCK.size):
        docs, tokens, size = BLOCK.unpack(head)
        keys, missing = np.frombuffer(file.read(8 * docs), "<i8"), np.frombuffer(file.read(docs), np.uint8)
        sizes = np.frombuffer(file.read(8 * docs), "<u8").astype(np.int64)
        ids = by_rank[decode_ranks(file.read(-(-tokens // 4)), file.read(size), tokens)]
        yield [None if gone else key for key, gone in zip(keys.tolist(), missing.tolist())], sizes, ids


def read_files(files: DataFrame) -> DataFrame:
    """The documents in files listed by `path` and `start`: `doc_id`, `start` (the
    tokens of all documents before it) and `ids`, as little-endian unsigned 32-bit
    integers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for listed in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(listed["path"])
                start = listed["start"]
                with store.open_input_stream(path, compression=None) as file:
                    for keys, sizes, ids in read_blocks(file):
                        ends = np.cumsum(sizes)
                        content, cuts = ids.tobytes(), [0, *(4 * ends).tolist()]
                        yield pa.RecordBatch.from_arrays([
                            pa.array(keys, pa.int64()), pa.array(start + ends - sizes),
                            pa.array([content[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())], names=["doc_id", "start", "ids"])
                        start += int(ends[-1])

    files = keep(files, "token-file-list")
    # A number of partitions keeps adaptive execution from reading all files in one task.
    return files.repartition(max(files.count(), 1)).mapInArrow(read, "doc_id long, start long, ids binary")


def filed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Write the token ids of all documents to files, and read back where each
    document lies, its length and a checksum."""
    vocabulary, id_type = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "<u2"
    encoded = token_ids(read_corpus(spark, base), vocabulary, id_type=id_type)
    found = read_files(write_files(encoded, work_path(spark, "tokens"), id_type))
    return found.select("doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
