"""Byte-level byte-pair encoding with a cache of whole words."""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from itertools import islice
from struct import pack

import numpy as np
import tiktoken

# How this vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"  # has the id after the last of the vocabulary
CACHED_WORDS = 600_000
LOOSE_SPACE = re.compile(r" (?:\s|$)")


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return pack("<%dI" % len(ids), *ids)


def make_room(cache: dict, needed: set) -> None:
    """Once a cache is full, drop the half of its words that came first."""
    if len(cache) + len(needed) > CACHED_WORDS:
        for word in list(islice(cache, len(cache) // 2)):
            del cache[word]


class BytePairEncoder(dict):
    """Encodes texts; where a text names END_OF_TEXT, it gets that token.

    As a dict, it caches the packed ids of words, each with the space before it.
    """

    def __init__(self, ranks: bytes):
        super().__init__()
        pairs = (line.split() for line in ranks.splitlines() if line)
        tokens = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding("byte_pairs", pat_str=SPLIT_PATTERN, special_tokens={END_OF_TEXT: max(tokens.values()) + 1},
                                          mergeable_ranks=tokens)
        self.opens_word = np.zeros(max(tokens.values()) + 2, bool)
        self.opens_word[[rank for token, rank in tokens.items() if token[:1] == b" "]] = True

    def learn(self, words: list[str]) -> None:
        """Encode words into the cache, all in one text; a token that starts
        with a space starts the next word."""
        ids = np.array(self.encoding.encode("".join(" " + word for word in words), allowed_special="all"), "<u4")
        cuts = [*(np.flatnonzero(self.opens_word[ids]) * 4).tolist(), 4 * len(ids)]
        content = ids.tobytes()
        self.update((word, content[a:b]) for word, a, b in zip(words, cuts[:-1], cuts[1:], strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of every text.

        The split pattern always starts a new part at a space followed by a
        visible character, so words can be encoded one by one.  Texts with
        runs of white space are encoded whole.
        """
        split = [[text] if LOOSE_SPACE.search(text) else text.split(" ") for text in texts]
        needed = {word for words in split for word in words[1:]}
        make_room(self, needed)
        self.learn(sorted(needed - self.keys()))
        return [packed(self.encoding.encode(words[0], allowed_special="all")) + b"".join(map(self.__getitem__, words[1:])) for words in split]


@lru_cache(maxsize=2)
def encoder_of(ranks: bytes) -> BytePairEncoder:
    """The process's encoder for a vocabulary file's content."""
    return BytePairEncoder(ranks)
