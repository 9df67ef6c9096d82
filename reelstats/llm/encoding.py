"""Token ids of texts by a tokenizer file of the tokenizers library."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# White space and the characters up to the next white space. A byte-level
# tokenizer never joins what stands on both sides of such a border.
_CHUNK = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
# A line end, a word and punctuation after it, which byte-level tokenizers never join.
_WORD = re.compile(r"(\n?)( ?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]+)([!-/:-@\[-`{-~]*)")
_SPLITTER = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
# Chunks that a Python worker remembers, and the longest of them.
_REMEMBERED = 1_300_000
_LONGEST = 40


def tokenizer_text(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file, read once and sent to all executors."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def id_type(text: str) -> np.dtype:
    """The narrowest unsigned type that holds every id."""
    return np.dtype("<u2" if Tokenizer.from_str(text).get_vocab_size() <= 1 << 16 else "<u4")


def byte_letters() -> dict[int, str]:
    """Byte -> the character that stands for it in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [x for x in range(256) if x not in shown]
    return {x: chr(x) for x in shown} | {x: chr(256 + k) for k, x in enumerate(hidden)}


def splits_words(text: str) -> bool:
    """Whether a tokenizer file parts words by the usual byte-level pattern, and
    changes nothing before that."""
    file = json.loads(text)
    splitter = file["pre_tokenizer"] or {}
    return (file["normalizer"] is None and file["model"]["type"] == "BPE" and all(x["special"] for x in file["added_tokens"])
            and {k: splitter.get(k) for k in _SPLITTER} == _SPLITTER)


class Encoder(dict):
    """Chunk of text -> bytes of its ids. Words that were seen before are not
    encoded again; one worker keeps its encoder for all its tasks. A new word goes
    straight to the tokenizer's merges, as there is nothing in it to part."""

    def __init__(self, text: str):
        super().__init__()
        self.type = id_type(text)
        self.tokenizer = Tokenizer.from_str(text)
        self.tokenizer.encode_special_tokens = True  # in a text they are ordinary characters
        self.merge = self.tokenizer.model.tokenize if splits_words(text) else None
        self.letters = byte_letters()
        ids = np.arange(max(self.tokenizer.get_vocab().values()) + 1).astype(self.type)
        self.written = [x.tobytes() for x in ids]

    def __missing__(self, chunk: str) -> bytes:
        parts = _WORD.fullmatch(chunk) if self.merge else None
        if parts is None:
            out = self._bytes(self.tokenizer.encode(chunk, add_special_tokens=False).ids)
        elif parts[1] or parts[3]:
            out = b"".join([self[x] for x in parts.groups() if x])
        else:
            spelled = chunk.replace(" ", self.letters[32]) if chunk.isascii() else chunk.encode().decode("latin-1").translate(self.letters)
            out = self._bytes([x.id for x in self.merge(spelled)])
        if len(chunk) <= _LONGEST:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[chunk] = out
        return out

    def _bytes(self, ids: list[int]) -> bytes:
        return b"".join([self.written[x] for x in ids])

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text, as little-endian numbers; none for null."""
        return b"".join(map(self.__getitem__, _CHUNK.findall(text))) if text else b""

    def one(self, token_id: int) -> bytes:
        return np.array([token_id], self.type).tobytes()


@lru_cache(maxsize=1)
def encoder(text: str) -> Encoder:
    """This worker's encoder for a tokenizer."""
    return Encoder(text)
