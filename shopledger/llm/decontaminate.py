"""Benchmark decontamination by greedy string tiling.

A document and a test item that share a seed of ``min_match`` words are
compared by running Karp-Rabin tiling: equal stretches of unmarked words are
found by rolling hashes at a search length that starts long and halves, each is
extended as far as it goes, and the longest are marked first without overlap.
The share of the item's words under tiles is its coverage. Tiles may lie in
any order, so a passage whose parts were moved around is caught as well.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.tables import ID, id_and_text, map_texts, read_table

ITEM = "item_id"
BLOCK_CHARS = 16_000_000  # characters of test items held in memory at once
BASE = np.array([0x9E3779B97F4A7C15], np.uint64)  # an array, whose products wrap silently
WORD = re.compile(r"\w+")


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def window_hashes(tokens: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every window of ``length`` tokens, modulo 2**64."""
    total = len(tokens) - length + 1
    if total <= 0:
        return np.empty(0, np.uint64)
    # windows of powers of two are joined, so a long window costs a few passes
    out, done, power = np.zeros(total, np.uint64), 0, tokens.astype(np.uint64) + np.uint64(1)
    factor, size = BASE, 1
    while size <= length:
        if length & size:
            out = out * factor + power[done:done + total]
            done += size
        if size * 2 <= length:
            power = power[:-size] * factor + power[size:]
        factor, size = factor * factor, size * 2
    return out


def tile(item: np.ndarray, doc: np.ndarray, min_match: int) -> list[tuple[int, int, int]]:
    """Tiles (start in item, start in doc, length), longest first at each search length.

    A match that overlaps a longer tile is dropped, though part of it may still
    be free, so the shortest length is searched until nothing new is found.
    """
    free_item, free_doc, tiles = np.ones(len(item), bool), np.ones(len(doc), bool), []
    length = max(min_match, len(item) // 2)
    while True:
        found, longest = [], 0
        at_doc = _free_windows(free_doc, length)
        doc_hash = window_hashes(doc, length)[at_doc]
        order = np.argsort(doc_hash, kind="stable")
        doc_hash, at_doc = doc_hash[order], at_doc[order]
        at_item = _free_windows(free_item, length)
        item_hash = window_hashes(item, length)[at_item]
        low, high = np.searchsorted(doc_hash, item_hash, "left"), np.searchsorted(doc_hash, item_hash, "right")
        for i, a, b in zip(at_item[high > low].tolist(), low[high > low], high[high > low]):
            for j in at_doc[a:b].tolist():
                size = _extend(item, doc, free_item, free_doc, i, j)
                if size >= length:
                    found.append((size, i, j))
                    longest = max(longest, size)
        if longest > 2 * length:
            length = longest
            continue
        known = len(tiles)
        for size, i, j in sorted(found, key=lambda m: (-m[0], m[1], m[2])):
            if free_item[i:i + size].all() and free_doc[j:j + size].all():
                free_item[i:i + size] = free_doc[j:j + size] = False
                tiles.append((i, j, size))
        if length == min_match and len(tiles) == known:
            return tiles
        length = max(min_match, length // 2)


def _free_windows(free: np.ndarray, length: int) -> np.ndarray:
    taken = np.concatenate(([0], np.cumsum(~free)))
    return np.flatnonzero(taken[length:] == taken[:len(taken) - length]) if len(free) >= length else np.empty(0, int)


def _extend(item, doc, free_item, free_doc, i, j) -> int:
    end = min(len(item) - i, len(doc) - j)
    stop = np.flatnonzero(
        (item[i:i + end] != doc[j:j + end]) | ~free_item[i:i + end] | ~free_doc[j:j + end]
    )
    return int(stop[0]) if len(stop) else end


class TestItems:
    """Test items as numbered words, with the hashes of their seeds."""

    def __init__(self, rows: list[tuple[int, str]], min_match: int):
        self.min_match, self.number = min_match, {}
        self.items, self.short, seeds, owners = [], {}, [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for item_id, text in rows:
            tokens = np.array([self.number.setdefault(w, len(self.number) + 1) for w in words(text)], np.int64)
            if 0 < len(tokens) < min_match:
                self.short.setdefault(len(tokens), []).append((item_id, tokens, window_hashes(tokens, len(tokens))[0]))
            own = np.unique(window_hashes(tokens, min_match))
            seeds.append(own)
            owners.append(np.full(len(own), len(self.items)))
            self.items.append((item_id, tokens))
        seeds, owners = np.concatenate(seeds), np.concatenate(owners)
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owners = seeds[order], owners[order]

    def covered(self, text: str, least: float) -> list[tuple[int, int, int, float]]:
        """(item id, tiles, words under tiles, coverage) of items covered by at least ``least``."""
        number = self.number
        doc = np.array([number.get(w, 0) for w in words(text)], np.int64)
        found = self._whole(doc)
        hashes = window_hashes(doc, self.min_match)
        low = np.searchsorted(self.seeds, hashes)
        hit = np.unique(hashes[(low < len(self.seeds)) & (self.seeds[np.minimum(low, len(self.seeds) - 1)] == hashes)])
        if not len(hit):
            return found
        first, last = np.searchsorted(self.seeds, hit, "left"), np.searchsorted(self.seeds, hit, "right")
        for k in sorted({int(o) for a, b in zip(first, last) for o in self.owners[a:b]}):
            item_id, tokens = self.items[k]
            tiles = tile(tokens, doc, self.min_match)
            matched = sum(size for _, _, size in tiles)
            if matched >= least * len(tokens):
                found.append((item_id, len(tiles), matched, matched / len(tokens)))
        return found

    def _whole(self, doc: np.ndarray) -> list[tuple[int, int, int, float]]:
        """Items shorter than a seed that stand in the document word for word."""
        found = []
        for size, items in self.short.items():
            hashes = window_hashes(doc, size)
            for item_id, tokens, own in items:
                if any((doc[at:at + size] == tokens).all() for at in np.flatnonzero(hashes == own).tolist()):
                    found.append((item_id, 1, size, 1.0))
        return found


def contaminated(docs: DataFrame, benchmark: DataFrame, min_match: int = 5, coverage: float = 0.8) -> DataFrame:
    """(doc_id, item_id, tiles, matched_words, coverage): every document that holds most of a test item.

    Test items are compared with all documents in blocks of at most
    ``BLOCK_CHARS`` characters, one pass over the documents per block, so a
    benchmark of any size fits in memory. Items with fewer than ``min_match``
    words are reported where all their words stand together; items without words never are. NULL
    texts count as empty. Repeated items and documents are each reported.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(ITEM).cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    schema = "doc_id bigint, item_id bigint, tiles int, matched_words bigint, coverage double"
    texts, parts = id_and_text(docs), []
    for block in range(blocks):
        rows = items.where(F.expr(f"pmod(xxhash64(item_id, text), {blocks}) = {block}")).collect()
        rows = [(r[0], r[1]) for r in rows if words(r[1])]
        if rows:
            held = spark.sparkContext.broadcast(TestItems(rows, min_match))
            parts.append(map_texts(texts, schema, _search(held, coverage)))
    if not parts:
        return spark.createDataFrame([], schema)
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def _search(held, coverage: float):
    def work(ids, texts):
        rows = [(i, *f) for i, t in zip(ids, texts) for f in held.value.covered(t, coverage)]
        names = [ID, ITEM, "tiles", "matched_words", "coverage"]
        return dict(zip(names, map(list, zip(*rows)))) if rows else {n: [] for n in names}

    return work


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of each item they hold."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
