"""Byte-level BPE encoding and decoding with a public tokenizer's vocabulary.

A text splits into pieces (a word with the space before it, a number, a run
of signs). Each piece starts as single bytes. Its part boundaries and the merge
rank of every adjacent pair lie in two short lists. The smallest rank is found
by a scan, its boundary is deleted and the two ranks beside it are looked up
anew, until no pair can merge. Pieces repeat, so a codec keeps the ids of those
it has met in tables of bounded size. Spark sends it to the Python workers as a
broadcast variable, and its tables go when the worker has other work.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from shopledger.llm.tables import ID, id_and_text, map_texts, read_table

CACHED = 500_000  # entries of a worker's tables of known pieces; results do not depend on it
LONG = 64  # parts beyond which a word is merged through a heap
NO_MERGE = 1 << 60


def read_vocabulary(path: str) -> dict:
    """Vocabulary, merges and special tokens of a byte-level BPE tokenizer file, for use in tasks."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model = content["model"]
    merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
    special = {t["content"]: t["id"] for t in content.get("added_tokens") or ()}
    return {"vocab": model["vocab"], "merges": merges, "special": special}


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes in
    order for the characters from 256 on.
    """
    shown = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


#: Unicode white space; Python's own \s would add four control characters.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)


class Merges:
    """The ranked merges that turn the bytes of a piece into tokens."""

    def __init__(self, vocabulary: dict):
        vocab = vocabulary["vocab"]
        self.single = [vocab[letter] for letter in byte_letters()]
        self.rank = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(vocabulary["merges"])}
        self.made = [vocab[a + b] for a, b in vocabulary["merges"]]

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        parts = [self.single[b] for b in piece]
        if len(parts) > LONG:
            return self._merge_long(parts)
        rank_of = self.rank.get
        ranks = [rank_of(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks:
            best = min(ranks)
            if best == NO_MERGE:
                break
            at = ranks.index(best)
            parts[at:at + 2] = [self.made[best]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((parts[at - 1], parts[at]), NO_MERGE)
            if at < len(ranks):
                ranks[at] = rank_of((parts[at], parts[at + 1]), NO_MERGE)
        return parts

    def _merge_long(self, parts: list[int | None]) -> list[int]:
        """The same merges in the same order, from a heap of ranks over linked parts: no rescan for each merge."""
        rank_of, size = self.rank.get, len(parts)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        heap = [(rank, i) for i, pair in enumerate(zip(parts, parts[1:])) if (rank := rank_of(pair)) is not None]
        heapify(heap)
        while heap:
            rank, at = heappop(heap)
            gone = after[at]
            if parts[at] is None or gone == size or rank_of((parts[at], parts[gone])) != rank:
                continue  # one of the two has changed since
            parts[at], parts[gone] = self.made[rank], None
            after[at] = after[gone]
            if after[at] < size:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < size and (new := rank_of((parts[left], parts[after[left]]))) is not None:
                    heappush(heap, (new, left))
        return [p for p in parts if p is not None]


class Codec:
    """Encodes texts to token ids and back. A copy sent elsewhere starts with empty tables."""

    def __init__(self, vocabulary: dict):
        value = {letter: i for i, letter in enumerate(byte_letters())}
        self.merges, self.special = Merges(vocabulary), vocabulary["special"]
        self.bytes_of = {i: bytes(value[c] for c in token) for token, i in vocabulary["vocab"].items()}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._start_tables()

    def _start_tables(self) -> None:
        pieces = _Pieces(self.merges.merge)
        self.first, self.later = _Chunks("", pieces), _Chunks(" ", pieces)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("first", "later")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start_tables()

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if not self.split_special:
            return self._plain(text)
        out = [
            np.array([self.special[part]], "<u4").tobytes() if i % 2 else self._plain(part)
            for i, part in enumerate(self.split_special.split(text))
        ]
        return b"".join(out)

    def _plain(self, text: str) -> bytes:
        """A piece never reaches over a space that follows a visible character, so texts split there."""
        if not text:
            return b""
        if _SPACE_RUN.search(text):
            chunks = _CHUNK_START.split(text)
            return b"".join([self.first[c] for c in chunks])
        head, *rest = text.split(" ")
        return self.first[head] + b"".join([self.later[c] for c in rest])

    def decode(self, ids: bytes) -> str:
        known = self.bytes_of
        return b"".join([known[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


_SPACE_RUN = re.compile(r"\s ")
_CHUNK_START = re.compile(r"(?<=\S)(?= )")


class _Bounded(dict):
    """A table of results that starts afresh when it is full."""

    def keep(self, key, value):
        if len(self) >= CACHED:
            self.clear()
        if len(key) < 100:
            self[key] = value
        return value


class _Chunks(_Bounded):
    """Ids of each chunk of text met so far, with ``before`` in front of it."""

    def __init__(self, before: str, pieces: _Pieces):
        super().__init__()
        self.before, self.pieces = before, pieces

    def __missing__(self, chunk: str) -> bytes:
        return self.keep(chunk, b"".join([self.pieces[p] for p in PIECE.findall(self.before + chunk)]))


class _Pieces(_Bounded):
    """Ids of each piece met so far."""

    def __init__(self, merge):
        super().__init__()
        self.merge = merge

    def __missing__(self, piece: str) -> bytes:
        return self.keep(piece, pack(f"<{len(ids := self.merge(piece.encode()))}I", *ids))


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, ids binary, n_tokens) for every row; ids are little-endian unsigned 32-bit integers.

    The strings of special tokens become those tokens. A NULL text counts as
    empty and has no tokens.
    """
    held = docs.sparkSession.sparkContext.broadcast(Codec(read_vocabulary(tokenizer_file)))

    def work(ids, texts):
        codec = held.value
        found = [codec.encode(t) for t in texts]
        return {ID: ids, "ids": found, "n_tokens": [len(f) // 4 for f in found]}

    return map_texts(id_and_text(docs), "doc_id bigint, ids binary, n_tokens bigint", work)


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): digests of each text's ids and of the text decoded from them."""
    held = docs.sparkSession.sparkContext.broadcast(Codec(read_vocabulary(tokenizer_file)))

    def work(ids, texts):
        codec = held.value
        found = [codec.encode(t) for t in texts]
        return {
            ID: ids,
            "n_tokens": [len(f) // 4 for f in found],
            "ids_sha256": [hashlib.sha256(f).hexdigest() for f in found],
            "decoded_sha256": [hashlib.sha256(codec.decode(f).encode()).hexdigest() for f in found],
        }

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return map_texts(id_and_text(docs), schema, work)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document, encoded and decoded with the 50k byte-level vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return round_trip(read_table(spark, folder, "documents"), path)
