"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

Each word's characters start as symbols.  An agenda holds every adjacent pair
that forms a vocabulary piece, best score first and leftmost first among
equals; taking pairs from it merges the word into its pieces.  Words repeat, so
their ids are cached, and the words that an Arrow batch adds to the cache are
checked against the sentencepiece library together.
"""

from __future__ import annotations

import heapq
import os
import re
import sys
import warnings
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from streamflat.llm.byte_pairs import make_room, packed
from streamflat.llm.tables import read_corpus

SPACE = "▁"  # stands for a space within pieces
LONG_WORD = 40
NEVER = np.iinfo(np.int64).max
SPACED_WORDS = re.compile(r" +[^ ]*")


class PieceEncoder(dict):
    """Encodes texts; as a dict, it caches the packed ids of words.

    A word is what follows one space, further spaces included.  Vocabulary
    pieces hold spaces only at their start, so words never merge with each other.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.library = SentencePieceProcessor(model_proto=model)
        size = self.library.vocab_size()
        self.pieces = {self.library.id_to_piece(i): i for i in range(size)
                       if not (self.library.is_control(i) or self.library.is_unknown(i)
                               or self.library.is_byte(i) or self.library.is_unused(i))}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.pieces):
            raise ValueError("the vocabulary has pieces that span words")
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # Equal scores share a rank; the agenda takes the smallest rank first.
        _, ranks = np.unique([-self.library.get_score(i) for i in range(size)], return_inverse=True)
        self.ranks = ranks
        pairs = sorted((self.pieces[piece[:k]] * size + self.pieces[piece[k:]], i)
                       for piece, i in self.pieces.items() for k in range(1, len(piece))
                       if piece[:k] in self.pieces and piece[k:] in self.pieces)
        self.pair_keys, self.pair_ids = np.array(pairs, np.int64).reshape(-1, 2).T.copy()
        self.characters = np.full(sys.maxunicode + 1, -1, np.int32)
        self.characters[:128] = self.bytes[:128]
        for piece, i in self.pieces.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i

    def merge_words(self, words: list[str]) -> list[bytes]:
        """Packed ids of many words, whose agendas are worked off side by side.

        Each round merges the pair at the head of every word's agenda.  Long
        words and those with characters outside the vocabulary go one by one.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ids = self.characters[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)].astype(np.int64)
        owner = np.repeat(np.arange(len(words)), lengths)
        alone = lengths > LONG_WORD
        alone[owner[ids < 0]] = True
        done: list[tuple[np.ndarray, np.ndarray]] = []
        open_ = ~alone[owner]
        ids, owner = ids[open_], owner[open_]
        size = self.library.vocab_size()
        while len(ids):
            keys = ids[:-1] * size + ids[1:]
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            merged = self.pair_ids[at]
            agenda = np.full(len(ids), NEVER, np.int64)
            found = (self.pair_keys[at] == keys) & (owner[:-1] == owner[1:])
            agenda[:-1][found] = self.ranks[merged[found]] * len(ids) + np.flatnonzero(found)
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            first = np.minimum.reduceat(agenda, starts)
            left = first[first < NEVER] % len(ids)
            finished = np.repeat(first == NEVER, np.diff(np.r_[starts, len(ids)]))
            done.append((ids[finished], owner[finished]))
            ids[left] = merged[left]
            finished[left + 1] = True
            ids, owner = ids[~finished], owner[~finished]
        ids, owner = (np.concatenate(parts) for parts in zip(*done)) if done else (ids, owner)
        order = np.argsort(owner, kind="stable")
        packed_ids = ids[order].astype("<u4").tobytes()
        ends = np.cumsum(np.bincount(owner, minlength=len(words))) * 4
        result = [packed_ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
        for i in np.flatnonzero(alone).tolist():
            result[i] = packed(self.merge_word(words[i]))
        return result

    def merge_word(self, word: str) -> list[int]:
        """Ids of one word, with its agenda in a heap."""
        symbols = list(word)
        following, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        agenda: list[tuple[int, int, int, str]] = []

        def propose(left: int, right: int) -> None:
            if left >= 0 and right < len(symbols):
                pair = symbols[left] + symbols[right]
                if pair in self.pieces:
                    heapq.heappush(agenda, (int(self.ranks[self.pieces[pair]]), left, right, pair))

        for i in range(len(symbols) - 1):
            propose(i, i + 1)
        while agenda:
            _, left, right, pair = heapq.heappop(agenda)
            if not symbols[left] or not symbols[right] or symbols[left] + symbols[right] != pair:
                continue  # one of the two has merged with another neighbour
            symbols[left], symbols[right] = pair, ""
            following[left] = following[right]
            if following[right] < len(symbols):
                before[following[right]] = left
            propose(before[left], left)
            propose(left, following[left])
        return [i for symbol in symbols if symbol
                for i in ([self.pieces[symbol]] if symbol in self.pieces else [self.bytes[b] for b in symbol.encode()])]

    def words(self, text: str) -> list[str]:
        text = text.replace(SPACE, " ")
        if "  " in text or text[:1] == " " or text[-1:] == " ":
            return [word[1:] for word in SPACED_WORDS.findall(" " + text)]
        return text.split(" ")

    def learn(self, words: list[str]) -> None:
        """Encode words into the cache and check them against the library, whose
        ids replace any that differ."""
        own = self.merge_words([SPACE + word.replace(" ", SPACE) for word in words])
        self.update(zip(words, own))
        # One text of all words checks them at once, but for those of white space and spaces.
        plain = [word for word in words if word and " " not in word]
        if packed(self.library.encode(" ".join(plain))) == b"".join(map(self.__getitem__, plain)):
            words = [word for word in words if " " in word]
        for word in filter(None, words):
            expected = packed(self.library.encode(word))
            if self[word] != expected:
                warnings.warn(f"the library encodes {word!r} differently; its ids are used")
                self[word] = expected

    def encode(self, texts: list[str | None], begin: bool, end: bool) -> list[bytes]:
        """Packed ids of every text: little-endian unsigned 32-bit integers."""
        split = [self.words(text) if text else [] for text in texts]
        needed = {word for words in split for word in words}
        make_room(self, needed)
        self.learn(sorted(needed - self.keys()))
        head = packed([self.library.bos_id()]) if begin else b""
        tail = packed([self.library.eos_id()]) if end else b""
        return [b"".join([head, *map(self.__getitem__, words), tail]) for words in split]

    def decode(self, packed: list[bytes]) -> list[str]:
        return self.library.decode([np.frombuffer(ids, "<u4").tolist() for ids in packed], num_threads=1)


@lru_cache(maxsize=2)
def encoder_of(model: bytes) -> PieceEncoder:
    """The process's encoder for a model file's content."""
    return PieceEncoder(model)


def encode(docs: DataFrame, model: str, begin: bool = True, end: bool = True,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and `ids`, the text's ids packed as little-endian unsigned
    32-bit integers.  A null or empty text has only the begin and end ids.
    Other columns of `docs` are not read."""
    with open(model, "rb") as f:
        content = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = encoder_of(content).encode(batch.column(1).to_pylist(), begin, end)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=[id_col, "ids"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, model: str, id_col: str = "doc_id") -> DataFrame:
    """The id column, `ids` as given by `encode`, and `text`, their text by the
    library.  Null ids give an empty text."""
    with open(model, "rb") as f:
        content = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = encoder_of(content).decode([ids or b"" for ids in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[id_col, "ids", "text"])

    columns = f"`{id_col}` {encoded.schema[id_col].dataType.simpleString()}, ids binary, text string"
    return encoded.select(id_col, "ids").mapInArrow(run, columns)


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Number and digest of every document's ids, and the digest of their decoded text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode(encode(read_corpus(spark, base), model), model)
    return decoded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
