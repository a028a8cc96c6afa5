"""Byte-level BPE by dynamic programming over the prefixes of a piece of text.

The encoding of every prefix ends in exactly one token that can validly stand there. Storing that
last token per prefix is enough to read the whole encoding from the back. More bytes can then be
appended without looking at the encoding again, and an edit only recomputes the prefixes near it.

A token may follow another when merging their joined bytes gives back exactly these two tokens.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.llm import tasks
from wareflow.sources import tables

# How the vocabularies of this family cut a text before merging starts.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Encoded pieces that a worker remembers, and the longest piece worth remembering.
CACHED_PIECES = 1_000_000
CACHED_LENGTH = 64

# Stands for the rank of a merge that never happens.
_NEVER = 2**32

# Prefixes of long pieces are asked for in steps of so many bytes.
_SHALLOW = 256


class PrefixEncoder:
    """Encodes pieces of bytes with a table of token ranks, lower ranks merging first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.edges = lru_cache(maxsize=None)(self._edges)
        self.may_follow = lru_cache(maxsize=1_000_000)(self._may_follow)

    def _merges(self, parts: list[bytes]) -> Iterator[tuple[int, int]]:
        """Merge neighbouring parts in place, the lowest rank first, until none can be merged.

        Gives each merge's rank and place before it happens.
        """
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, _NEVER), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == _NEVER:
                break
            yield rank, at
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _edges(self, token: int) -> tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]]:
        """The first and the last part of a token while it is merged, each with the rank that ends it.

        Both are empty for a token that merging its bytes doesn't give.
        """
        data, first, last = self.tokens[token], [], []
        parts = [data[k : k + 1] for k in range(len(data))]
        for rank, at in self._merges(parts):
            if at == 0:
                first.append((parts[0], rank))
            if at == len(parts) - 2:
                last.append((parts[-1], rank))
        return ([*first, (data, _NEVER)], [*last, (data, _NEVER)]) if len(parts) == 1 else ([], [])

    def _may_follow(self, left: int | None, right: int) -> bool:
        """Replay how the parts beside the border grow: no merge across it may ever come first.

        Of merges with equal ranks the leftmost comes first.
        """
        after = self.edges(right)[0]
        if left is None:
            return bool(after)
        before, i, j = self.edges(left)[1], 0, 0
        while i < len(before) and j < len(after):
            (part, part_ends), (other, other_ends) = before[i], after[j]
            across = self.ranks.get(part + other, _NEVER)
            if across < part_ends and across <= other_ends:
                return False
            if part_ends == other_ends == _NEVER:
                return True
            if part_ends <= other_ends:
                i += 1
            else:
                j += 1
        return False

    def encode(self, data: bytes) -> list[int]:
        """The tokens of one piece; a piece that is itself a token stays whole."""
        if data in self.ranks:
            return [self.ranks[data]]
        return PrefixTokens(self, data).ids()

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that the tokens stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


class PrefixTokens:
    """A piece of bytes with the last token of its prefixes, open to appends and edits.

    ``last[end]`` is the token in which the encoding of the first ``end`` bytes ends, or None while
    nobody has asked for it.
    """

    def __init__(self, encoder: PrefixEncoder, data: bytes = b""):
        self.encoder, self.data, self.last = encoder, data, [None] * (len(data) + 1)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; no earlier prefix changes."""
        self.data += more
        self.last += [None] * len(more)

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Put ``new`` in place of ``data[start:stop]``.

        Later prefixes are recomputed only until as many in a row as the longest token has bytes
        end as they did before the edit: nothing further back decides the ones after them.
        """
        old, shift = self.last, len(new) - (stop - start)
        self.data = self.data[:start] + new + self.data[stop:]
        self.last = old[: start + 1] + [None] * (len(self.data) - start)
        same = 0
        for end in range(start + len(new) + 1, len(self.data) + 1):
            same = same + 1 if self.last_token(end) == old[end - shift] else 0
            if same == self.encoder.longest:
                self.last[end:] = old[end - shift :]
                break

    def last_token(self, end: int) -> int | None:
        """The one token in which the encoding of the first ``end`` bytes ends; None for no bytes."""
        found = self.last[end]
        if found is None and end:
            data, rank_of, may_follow = self.data, self.encoder.ranks.get, self.encoder.may_follow
            for start in range(max(0, end - self.encoder.longest), end):
                found = rank_of(data[start:end])
                if found is not None and may_follow(self.last_token(start), found):
                    self.last[end] = found
                    break
        return found

    def ids(self) -> list[int]:
        """The encoding, read from the last prefix back to the empty one."""
        for end in range(_SHALLOW, len(self.data), _SHALLOW):
            self.last_token(end)  # so that no call has to reach further back than this
        found, end = [], len(self.data)
        while end:
            found.append(self.last_token(end))
            end -= len(self.encoder.tokens[found[-1]])
        return found[::-1]


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Pieces(dict):
    """Packed ids of the pieces met so far; starts anew when full."""

    def __init__(self, encoder: PrefixEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, piece: str) -> bytes:
        packed = _pack(self.encoder.encode(piece.encode()))
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = packed
        return packed


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


_split = regex.compile(SPLIT_PATTERN).findall


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _shared_pieces(spark: SparkSession, ranks_path: str) -> Callable[[], _Pieces]:
    """Sends the rank file to the workers; the function gives a worker its table of known pieces."""
    content = _read(ranks_path)
    ranks, key = spark.sparkContext.broadcast(content), hashlib.sha256(content).hexdigest()
    return lambda: tasks.keep_in_worker(key, lambda: _Pieces(PrefixEncoder(parse_ranks(ranks.value))))


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode the whole ``text`` of each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_tokens`` and ``token_ids``, the ids as little-endian unsigned 32-bit
    integers in one binary value. A null or empty text has no tokens; repeated rows stay repeated.
    """
    pieces = _shared_pieces(docs.sparkSession, ranks_path)

    def encode_text(doc_id, text):
        packed = b"".join(map(pieces().__getitem__, _split(text or "")))
        return doc_id, len(packed) // 4, packed

    schema = f"doc_id {tasks.type_of(docs, 'doc_id')}, n_tokens long, token_ids binary"
    return tasks.map_rows(docs.select("doc_id", "text"), encode_text, schema)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for, to the rows of ``encode``."""
    pieces = _shared_pieces(encoded.sparkSession, ranks_path)

    def decode_ids(doc_id, n_tokens, token_ids):
        return doc_id, n_tokens, token_ids, pieces().encoder.decode(np.frombuffer(token_ids, "<u4").tolist())

    schema = f"doc_id {tasks.type_of(encoded, 'doc_id')}, n_tokens long, token_ids binary, decoded binary"
    return tasks.map_rows(encoded.select("doc_id", "n_tokens", "token_ids"), decode_ids, schema)


def run_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes."""
    tasks.configure(spark)
    ranks_path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    encoded = encode(tables.load(spark, tables_dir, "documents"), ranks_path)
    return decode(encoded, ranks_path).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
