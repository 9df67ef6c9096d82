"""SentencePiece encoding and decoding as a weighted transducer.

A BPE model merges neighbours by priority. Two facts let a shortest path find the
same pieces: a cut between two pieces only depends on these two, and each prefix of
a text ends in one piece of its own encoding. So the transducer has an arc from one
piece to the next of weight 0 where the model, given only both of them, keeps the
cut, and of infinite weight else. A text is composed with it position by position,
and the path of finite weight is the encoding. Characters without a piece fall back
to bytes.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_format

SPACE = "▁"
_LONGEST = 40
_REMEMBERED = 1_000_000


class PieceTransducer(dict):
    """Chunk of text -> bytes of its ids (little-endian 32-bit)."""

    def __init__(self, model: bytes):
        super().__init__()
        proto = model_format.ModelProto.FromString(model)
        kinds = model_format.ModelProto.SentencePiece
        if proto.trainer_spec.model_type != model_format.TrainerSpec.BPE or proto.normalizer_spec.precompiled_charsmap:
            raise ValueError("only BPE models without a character map are supported")
        self.rules = proto.normalizer_spec
        self.ids = {x.piece: k for k, x in enumerate(proto.pieces) if x.type == kinds.NORMAL}
        self.ranks = {x.piece: -x.score for x in proto.pieces if x.type == kinds.NORMAL}
        self.bytes = {int(x.piece[3:5], 16): k for k, x in enumerate(proto.pieces) if x.type == kinds.BYTE}
        self.unknown = next(k for k, x in enumerate(proto.pieces) if x.type == kinds.UNKNOWN)
        self.codes = {x: k.to_bytes(4, "little") for x, k in self.ids.items()}
        self.beginnings = {x[:k] for x in self.ids for k in range(1, len(x) + 1)}
        self.output = {k: x.piece.replace(SPACE, " ").encode() if x.type == kinds.NORMAL else b"" for k, x in enumerate(proto.pieces)}
        self.output |= {k: bytes([x]) for x, k in self.bytes.items()} | {self.unknown: " ⁇ ".encode()}
        self.merges: dict[str, list[tuple[float, str, str]] | None] = {}
        self.arcs: dict[tuple[str, str], float] = {}
        self.steps: dict[str, tuple[str, str]] = {}
        self.shorter: dict[str, str] = {}
        apart = not any(re.search(f"[^{SPACE}]{SPACE}|\n", x) for x in self.ids)
        self.chunks = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+" if apart else "(?s).+")

    def normalise(self, text: str) -> str:
        if self.rules.remove_extra_whitespaces:
            text = re.sub(" +", " ", text.strip(" "))
        if text and self.rules.add_dummy_prefix:
            text = f" {text}"
        return text.replace(" ", SPACE) if self.rules.escape_whitespaces else text

    def _merged(self, piece: str) -> list[tuple[float, str, str]] | None:
        """(rank, first symbol, last symbol) after each merge that makes ``piece``
        from its characters; None if the model never makes it."""
        if piece not in self.merges:
            symbols, steps = list(piece), []
            while len(symbols) > 1:
                rank, k = min((self.ranks.get(a + b, math.inf), k) for k, (a, b) in enumerate(zip(symbols, symbols[1:], strict=False)))
                if rank == math.inf:
                    break
                symbols[k:k + 2] = [symbols[k] + symbols[k + 1]]
                steps.append((rank, symbols[0], symbols[-1]))
            self.merges[piece] = steps if len(symbols) == 1 else None
        return self.merges[piece]

    def weight(self, left: str, right: str) -> float:
        """0 if the cut between two neighbours lasts, else infinite."""
        if (left, right) not in self.arcs:
            if len(self.arcs) >= _REMEMBERED:
                self.arcs.clear()
            self.arcs[left, right] = self._weight(left, right)
        return self.arcs[left, right]

    def _weight(self, left: str, right: str) -> float:
        before, after = self._merged(left), self._merged(right)
        i = j = 0
        last, first = left[-1], right[0]
        while True:
            across = self.ranks.get(last + first, math.inf)
            own = before[i][0] if i < len(before) else math.inf
            other = after[j][0] if j < len(after) else math.inf
            if across < math.inf and across < own and across <= other:
                return math.inf
            if own == other == math.inf:
                return 0.0
            if own <= other:
                last = before[i][2]
                i += 1
            else:
                first = after[j][1]
                j += 1

    def _shorter(self, piece: str) -> str:
        """The longest piece that ``piece`` ends with, apart from itself; a single
        character always counts. Empty if there is none."""
        if piece not in self.shorter:
            ends = (piece[k:] for k in range(1, len(piece)))
            self.shorter[piece] = next((x for x in ends if len(x) == 1 or x in self.ids and self._merged(x) is not None), "")
        return self.shorter[piece]

    def _step(self, text: str) -> tuple[str, str]:
        """The longest end of ``text`` that some piece begins with, and the longest piece
        that ``text`` ends with."""
        state = next((text[k:] for k in range(len(text)) if text[k:] in self.beginnings), "")
        found = state, state if state in self.ids and self._merged(state) is not None else self._shorter(state) or text[-1]
        if len(self.steps) >= _REMEMBERED:
            self.steps.clear()
        self.steps[text] = found
        return found

    def shortest_path(self, chunk: str) -> list[str]:
        """The pieces of a normalised text. At each position, the pieces that end there are
        tried, longest first."""
        steps, arcs, shorter = self.steps, self.arcs, self.shorter
        state, ends = "", [""]
        for end, character in enumerate(chunk, 1):
            state, piece = steps.get(state + character) or self._step(state + character)
            while piece and len(piece) < end:
                before = ends[-len(piece)]
                if before:
                    weight = arcs.get((before, piece))
                    if (self.weight(before, piece) if weight is None else weight) == 0:
                        break
                piece = shorter[piece] if piece in shorter else self._shorter(piece)
            ends.append(piece)
        out, at = [], len(chunk)
        while at:
            out.append(ends[at])
            at -= len(ends[at])
        return out[::-1]

    def _fallback(self, piece: str) -> bytes:
        """Ids of a character without a piece."""
        return np.array([self.bytes[x] for x in piece.encode()] if self.bytes else [self.unknown], "<i4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        out = b"".join([self.codes.get(x) or self._fallback(x) for x in self.shortest_path(chunk)])
        if len(chunk) <= _LONGEST:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[chunk] = out
        return out

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; none for null."""
        return np.frombuffer(b"".join([self[x] for x in self.chunks.findall(self.normalise(text or ""))]), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.output.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if self.rules.add_dummy_prefix and text.startswith(" ") else text


@lru_cache(maxsize=1)
def transducer(model: bytes) -> PieceTransducer:
    """This worker's transducer for a model."""
    return PieceTransducer(model)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, n_pieces, piece_ids, decoded) for each row: the ids of the whole
    text, and the text that they decode to. Null and empty texts have no pieces and
    decode to an empty text."""
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = transducer(model.value)
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.iloc[low:low + 1000]
                ids = [pieces.encode(x) for x in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "n_pieces": [len(x) for x in ids], "piece_ids": ids,
                                    "decoded": [pieces.decode(x) for x in ids]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, n_pieces long, piece_ids array<int>, decoded string")
