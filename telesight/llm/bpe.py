"""Byte-level BPE encoding and decoding with a rank queue, for texts of any form.

A pre-token is a linked list of byte pieces.  Every neighbouring pair that the
vocabulary can merge waits in the bucket of its merge rank.  A two-level bitmap marks the
buckets in use, 256 to a word, so the next rank is found by two find-first-set steps, and merging costs
the same for each byte of a pre-token of a million letters as of one of ten.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: How texts are cut into pre-tokens, as published with the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a ``.tiktoken`` file on the driver; tasks get them by broadcast."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


class Encoder(dict):
    """Ids of pre-tokens as little-endian 32-bit integers, remembered for recent ones."""

    def __init__(self, ranks: dict[bytes, int], limit: int = 400_000):
        super().__init__()
        self.ranks, self.limit, self.size = ranks, limit, (max(ranks.values(), default=0) >> 8) + 1
        self.split = regex.compile(SPLIT).findall

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        raw = piece.encode("utf-8")
        whole = self.ranks.get(raw)
        ids = [whole] if whole is not None else self.merge(raw)
        value = np.array(ids, "<u4").tobytes()
        if len(raw) <= 200:  # long pre-tokens hardly ever return
            self[piece] = value
        return value

    def merge(self, raw: bytes) -> list[int]:
        """Ids of ``raw``: always merge the pair of lowest rank, the leftmost of equals."""
        rank_of, n = self.ranks.get, len(raw)
        ends = list(range(1, n + 1))  # where the piece that starts here ends
        before = list(range(-1, n))  # where the piece before it starts
        pair = [rank_of(raw[i : i + 2]) for i in range(n - 1)]  # merge rank of a piece and its successor
        pair.append(None)
        top, low, buckets = 0, [0] * self.size, {}
        push = [(rank, i) for i, rank in enumerate(pair) if rank is not None]
        while True:
            for rank, i in push:
                waiting = buckets.get(rank)
                if waiting:
                    heappush(waiting, i)
                else:
                    buckets[rank] = [i]
                    word = rank >> 8
                    low[word] |= 1 << (rank & 255)
                    top |= 1 << word
            while top:
                word = (top & -top).bit_length() - 1
                bits = low[word]
                rank = (word << 8) + (bits & -bits).bit_length() - 1
                waiting = buckets[rank]
                i = heappop(waiting) if len(waiting) > 1 else waiting.pop()
                if not waiting:
                    bits &= bits - 1
                    low[word] = bits
                    if not bits:
                        top &= top - 1
                if pair[i] == rank:
                    break  # else one of the two was merged since: a stale entry
            else:
                break
            middle = ends[i]
            end = ends[i] = ends[middle]
            pair[middle] = None
            push = []
            if end < n:
                before[end] = i
                rank = pair[i] = rank_of(raw[i : ends[end]])
                if rank is not None:
                    push.append((rank, i))
            else:
                pair[i] = None
            if i:
                start = before[i]
                rank = pair[start] = rank_of(raw[start:end])
                if rank is not None:
                    push.append((rank, start))
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[raw[i : ends[i]]])
            i = ends[i]
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text))) if text else b""


class Decoder:
    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {i: token for token, i in ranks.items()}

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def map_column(df: DataFrame, column: str, added: StructType, make: Callable[[], Callable]) -> DataFrame:
    """``df`` with the columns ``added``, computed from each value of ``column``.

    ``make`` runs once in each task and returns the function of one value, which returns
    one tuple.  Columns of ``df`` with the same names are replaced.
    """
    kept = [f for f in df.schema.fields if f.name not in added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = make()
        types = None
        for batch in batches:
            rows = [one(value.as_py()) for value in batch[column]]
            types = types or to_arrow_schema(added)
            columns = [pa.array([r[i] for r in rows], f.type) for i, f in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch[f.name] for f in kept] + columns, [f.name for f in kept] + added.names)

    return df.mapInArrow(run, StructType(kept + added.fields))


class Vocabulary:
    """Ranks on the driver, and in every Python worker an encoder and a decoder for them.

    A worker keeps what it unpacks from a broadcast, so words merged in one task are known in the next.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.made = ranks, {}

    def __getattr__(self, name: str):
        if name not in ("encode", "decode"):
            raise AttributeError(name)
        if name not in self.made:
            self.made[name] = Encoder(self.ranks).encode if name == "encode" else Decoder(self.ranks).decode
        return self.made[name]

    def __reduce__(self):
        return Vocabulary, (self.ranks,)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], decoded: bool = False) -> DataFrame:
    """``docs`` with ``token_ids`` (binary: little-endian unsigned 32-bit ids of the whole
    ``text``) and ``n_tokens``.  Null and empty texts have no tokens.  Special tokens are
    ordinary text.  Every byte is a token, so any text can be encoded.

    With ``decoded``, the ids are decoded again at once, as by ``decode_ids``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(ranks))
    added = StructType().add("token_ids", "binary").add("n_tokens", "long")

    def make():
        encode, decode = shared.value.encode, shared.value.decode

        def one(text):
            ids = encode(text)
            return (ids, len(ids) // 4, decode(ids)) if decoded else (ids, len(ids) // 4)

        return one

    return map_column(docs, "text", added.add("decoded", "binary") if decoded else added, make)


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded`` (binary), the bytes of its ``token_ids``; null ids give
    no bytes, an id outside the vocabulary is an error."""
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary(ranks))

    def make():
        decode = shared.value.decode
        return lambda ids: (decode(ids),)

    return map_column(encoded, "token_ids", StructType().add("decoded", "binary"), make)
