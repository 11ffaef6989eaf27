"""Byte-level BPE encoding and decoding of whole texts.

A text is first cut where no token can cross: before a single space between two
other characters. Pieces without such a place can be very long; their parts are
encoded side by side and concatenated as a tree, where the tokens around each
join are encoded again in growing windows until both sides agree.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from gaugeworks.llm.storage import prepare
from gaugeworks.llm.words import blocks

#: How a byte-level vocabulary of this kind splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NO_TOKEN_CROSSES = re.compile(r"(?<=\S)(?= \S)")
LEAF = 4096           # characters that are encoded in one go
AGREE = 2             # tokens that must agree on each side of a join
CACHED_PIECES = 200_000


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token bytes with their ids, and special tokens, of a tokenizer file (JSON)."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain}
    letters |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    return ({bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
             if token not in special}, special)


class Codec:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]):
        import tiktoken
        self._bpe = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks,
                                      special_tokens=special)
        self._known: dict[str, list[int]] = {}

    def encode(self, text: str) -> list[int]:
        known, ids = self._known, []
        for piece in _NO_TOKEN_CROSSES.split(text):
            found = known.get(piece)
            if found is None:
                found = self._encode_piece(piece)
                if len(piece) <= 64:
                    if len(known) >= CACHED_PIECES:
                        known.clear()
                    known[piece] = found
            ids += found
        return ids

    def decode(self, ids: list[int]) -> str:
        return self._bpe.decode(ids)

    def _encode_piece(self, text: str, leaf: int = LEAF) -> list[int]:
        if len(text) <= leaf:
            return self._bpe.encode(text, allowed_special="all")
        parts = self._bpe.encode_batch([text[i:i + leaf] for i in range(0, len(text), leaf)],
                                       num_threads=2, allowed_special="all")
        while len(parts) > 1:
            parts = [self._join(*parts[i:i + 2]) for i in range(0, len(parts), 2)]
        return parts[0]

    def _join(self, left: list[int], right: list[int] | None = None) -> list[int]:
        if right is None:
            return left
        size = 8
        while True:
            before, after = left[-size:], right[:size]
            try:
                window = self._bpe.encode(self._bpe.decode_bytes(before + after).decode(),
                                          allowed_special="all")
            except UnicodeDecodeError:      # a window edge inside a character
                window = []
            whole_left, whole_right = size >= len(left), size >= len(right)
            if (window and (whole_left or window[:AGREE] == before[:AGREE])
                    and (whole_right or window[-AGREE:] == after[-AGREE:])):
                return left[:-size] + window + right[size:]
            size = size * 2 + 1


def encode_and_decode(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, the tokens of the whole ``text``, and ``decoded``,
    the text that these ids stand for. Null counts as empty. Strings of special
    tokens in a text become these tokens. Columns of these names are replaced.
    """
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    docs = docs.drop(*({"ids", "decoded"} - {text}))
    schema = T.StructType([*docs.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType())])

    def run(batches):
        codec = Codec(*shared.value)
        for batch, texts in blocks(batches, text):
            ids = [codec.encode(t.decode()) if t else [] for t in texts]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ids, pa.list_(pa.int32())),
                 pa.array([codec.decode(i) for i in ids], pa.string())],
                [*batch.schema.names, "ids", "decoded"])
    return docs.mapInArrow(run, schema)
