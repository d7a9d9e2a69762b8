"""Byte-level BPE encoding and decoding with a longest-match automaton.

A text is cut by the split pattern, and each match is encoded on its own. The vocabulary's byte
strings are mapped to Latin-1 (one character per byte) and put in an Aho-Corasick automaton,
which finds the longest vocabulary entry at every byte in one scan. The encoder takes the longest
entry and goes on while each new token is compatible with the one before it; where none fits, it
steps back to a shorter entry and marks the dead position, so every byte is left at most once.
Two adjacent tokens are compatible if BPE gives exactly these two for their joint bytes. A
sequence whose neighbours are all compatible is the sequence that the merges give, so the result
equals merging by rank, in time linear in the length.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import lru_cache

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from .texts import Memo, map_texts, read_table

# The split pattern published with this vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteBpe:
    """Encoder and decoder for ``ranks``, the byte string of every token by its id order."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.token = {i: b for b, i in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.matches = ahocorasick.Automaton()
        for b in ranks:
            if self.merge(b) == [b]:  # an entry that no merge reaches stands only for a whole match
                self.matches.add_word(b.decode("latin-1"), (len(b) - 1, b))
        self.matches.make_automaton()
        self.compatible = Memo(lambda pair: self.merge(pair[0] + pair[1]) == [*pair], 500_000)
        self.shorter = Memo(self.longest_prefix, len(ranks), 1 << 30)
        self.packed = Memo(lambda piece: np.array(self.encode_piece(piece.encode()), "<u4").tobytes(), 1_000_000)

    def merge(self, data: bytes) -> list[bytes]:
        """BPE by repeated merging of the lowest-ranked pair; used on short strings only."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, 1 << 62), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 62:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def longest_prefix(self, token: bytes) -> bytes | None:
        """The longest entry that is a proper prefix of ``token``."""
        return next((token[:k] for k in range(len(token) - 1, 0, -1)
                     if self.matches.exists(token[:k].decode("latin-1"))), None)

    def encode_piece(self, data: bytes) -> list[int]:
        if data in self.ranks:
            return [self.ranks[data]]
        text = data.decode("latin-1")
        out = [token for _, (_, token) in self.matches.iter_long(text)]
        if b"".join(out) == data and all(map(self.compatible.__getitem__, zip(out, out[1:]))):
            return [self.ranks[b] for b in out]  # the longest matches fit together: no step back is needed
        longest: list[bytes | None] = [None] * (len(data) + 1)
        for end, (back, token) in self.matches.iter(text):
            longest[end - back] = token  # matches come by their end, so the last one is the longest
        out = []
        dead = bytearray(len(data) + 1)
        at, token = 0, longest[0]
        while token is not None:
            before = out[-1] if out else None
            while token is not None and (dead[at + len(token)] or before and not self.compatible[before, token]):
                token = self.shorter[token]
            if token is not None:
                out.append(token)
                at += len(token)
                token = longest[at]
            else:  # nothing fits here: take the last token back and try a shorter one
                dead[at] = 1
                token = out.pop()
                at -= len(token)
        return [self.ranks[b] for b in out]

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.packed.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Tokens of a rank file: a base64 byte string and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in data.splitlines() if line)}


@lru_cache(maxsize=2)
def encoder(rank_file: bytes) -> ByteBpe:
    return ByteBpe(parse_ranks(rank_file))


def encode_documents(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids): every text's token ids as little-endian unsigned 32-bit integers. A null text
    is encoded like an empty one, to no ids. Rows are kept as they come, repeats included."""
    def start():
        bpe = encoder(rank_file)
        return lambda text: (bpe.encode(text),)
    return map_texts(docs, id_col, text_col, start, {"ids": "binary"})


def decode_documents(encoded: DataFrame, rank_file: bytes, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """(id, data): the bytes that each row's token ids stand for."""
    kind = encoded.schema[id_col].dataType.simpleString()

    def run(batches):
        import pyarrow as pa
        bpe = encoder(rank_file)
        for b in batches:
            data = [bpe.decode(x or b"") for x in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(data, pa.binary())], names=["id", "data"])
    return (encoded.select(encoded[id_col].alias("id"), encoded[ids_col])
            .mapInArrow(run, f"id {kind}, data binary").withColumnRenamed("id", id_col))


def encoding_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: the number of tokens, a digest of its ids, and a digest of the bytes that
    decoding these ids gives back, which proves the round trip. The ids stay in their task."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        rank_file = f.read()

    def start():
        bpe = encoder(rank_file)

        def digests(text: str):
            ids = bpe.encode(text)
            return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()
        return digests
    return map_texts(read_table(spark, folder, "documents"), "doc_id", "text", start,
                     {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"})
