"""Removal of long repeated passages, found in Burrows-Wheeler transforms.

A byte goes when a string of ``length`` bytes that covers it also starts
somewhere else, in the same document or another. The work is dealt out so that
equal strings meet and no task sees the whole corpus:

1. Each string of ``length`` bytes has a seed, the ``SEED`` bytes in it with the
   smallest hash. Neighbouring strings with one seed form a stretch. Equal
   strings have equal seeds, so a string can only repeat among stretches of its
   seed, and a seed that occurs once is done with.
2. Equal stretches are folded into one with their number. The different
   stretches of a seed meet in one task, many seeds per task.
   A stretch that repeats without any other beside it is settled by its number.
3. There the stretches are joined and transformed. Breadth-first backward
   extension over the transform derives the common prefixes of neighbouring
   suffixes by increasing value and stops at ``length``: neighbours that are not
   separated by then share a string of ``length`` bytes.

A seed with very many different stretches (a common line in ever new
surroundings) does not go to one task: its stretches are cut again by longer
seeds, which tell those surroundings apart, and then go the same way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.tables import ID, TEXT, id_and_text, map_texts, read_table
from shopledger.session import work_dir

LENGTH = 200
SEED = 32
SLICE = 1 << 22  # starts handled at once; bounds memory for very long texts
BLOCK = 1 << 21  # bytes of stretches transformed at once
MANY = 20_000  # different stretches of one seed beyond which they are cut again by longer seeds
RUNS = "seed bigint, stretch bigint, runs array<int>"
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < size:
        for k, base in enumerate((BASE, UNBASE)):
            steps = np.full(2 * size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0][:size], _powers[1][:size]


class Hashes:
    """Hashes of any substrings of some bytes, from one running sum."""

    def __init__(self, data: np.ndarray):
        up, self.down = _power(len(data) + 1)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * up[:-1])))

    def of(self, starts, ends) -> np.ndarray:
        mixed = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(BASE)

    def windows(self, size: int) -> np.ndarray:
        mixed = (self.sums[size:] - self.sums[:-size]) * self.down[:len(self.sums) - size]
        return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(BASE)


def stretches(data: bytes, length: int = LENGTH, seed: int = SEED) -> tuple[np.ndarray, ...]:
    """(start, end, seed hash, stretch hash) of the stretches of a text, as arrays."""
    parts = [_stretches(data[at:at + SLICE + length - 1], at, length, seed) for at in range(0, len(data) - length + 1, SLICE)]
    return tuple(map(np.concatenate, zip(*parts))) if parts else tuple(np.empty(0, np.int64) for _ in range(4))


def _stretches(data: bytes, offset: int, length: int, seed: int) -> tuple[np.ndarray, ...]:
    hashes = Hashes(np.frombuffer(data, np.uint8))
    seeds = hashes.windows(seed)
    low = (seeds & ~np.uint64(0xFFFFFF)) | np.arange(len(seeds), dtype=np.uint64)  # equal hashes: the first place wins
    width, size = length - seed + 1, 1
    while size * 2 <= width:
        low, size = np.minimum(low[:-size], low[size:]), size * 2
    low = np.minimum(low[:len(low) - (width - size)], low[width - size:]) & np.uint64(0xFFFFFF)
    first = np.flatnonzero(np.concatenate(([True], low[1:] != low[:-1])))
    last = np.concatenate((first[1:], [len(low)])) - 1
    ends = last + length
    return first + offset, ends + offset, seeds[low[first].astype(int)].view(np.int64), hashes.of(first, ends).view(np.int64)


def repeated_starts(texts: list[bytes], length: int) -> np.ndarray:
    """Places in the joined texts (one separator after each) where a repeated string of ``length`` bytes starts."""
    joined = np.frombuffer(b"".join([t + b"\0" for t in texts]), np.uint8)
    symbols = np.where(joined > 0, np.cumsum(np.bincount(joined, minlength=256) > 0)[joined], 1).astype(np.uint8)
    symbols[np.cumsum([len(t) + 1 for t in texts]) - 1] = 0
    n = len(symbols)
    order = _sorted_suffixes(symbols, length)
    before = symbols[order - 1]  # the transform: the symbol before each suffix
    source = np.argsort(before, kind="stable")  # suffix j, without its first symbol, is suffix source[j]
    longer = np.empty(n, np.int64)  # and suffix i, with the symbol before it, is suffix longer[i]
    longer[source] = np.arange(n)
    apart = np.ones(n + 1, bool)
    apart[1:n] = symbols[order][1:] != symbols[order][:-1]  # no common prefix at all
    # two neighbours with one first symbol part where any suffixes between their sources part
    wide = np.flatnonzero(~apart[1:n] & (source[1:] != source[:-1] + 1)) + 1
    right, left = source[wide], source[wide - 1]
    new = np.flatnonzero(apart[:n])
    for _ in range(length - 1):  # one more common symbol each time, read from right to left
        seen = np.zeros(n, np.int32)
        seen[new] = 1
        np.cumsum(seen, out=seen)
        split = seen[right] > seen[left]
        found = np.concatenate((longer[new], wide[split]))
        wide, right, left = wide[~split], right[~split], left[~split]
        new = np.unique(found[~apart[found]])
        if not len(new):
            break
        apart[new] = True
    return order[~(apart[:-1] & apart[1:])]


def _sorted_suffixes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Suffixes in the order of at least their first ``length`` symbols; equal ones in the order of their places.

    The compared prefix grows threefold each time, or twofold where ranks need more than 21 bits.
    """
    n, known = len(symbols), 8
    key = np.lib.stride_tricks.sliding_window_view(np.concatenate((symbols, np.zeros(7, np.uint8))), 8)
    key = np.ascontiguousarray(key).view(">u8").ravel().astype(np.uint64)
    times, bits = (3, np.uint64(21)) if n < 1 << 21 else (2, np.uint64(32))
    while True:
        if known >= length:
            return np.argsort(key, kind="stable")
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.concatenate(([0], ordered[1:] != ordered[:-1])))
        key = rank
        for k in range(1, times):
            follow = np.zeros(n, np.uint64)
            follow[:max(0, n - k * known)] = rank[k * known:]
            key = key << bits | follow
        known *= times


def _runs(places: np.ndarray) -> list[int]:
    """Ascending numbers as (first, last) of each unbroken run, one after another."""
    if not len(places):
        return []
    breaks = np.flatnonzero(np.diff(places) > 1)
    return np.column_stack((places[np.concatenate(([0], breaks + 1))], places[np.concatenate((breaks, [-1]))])).ravel().tolist()


def _transformed(length: int):
    """For rows (seed, stretch, copies, bytes) sorted by seed: (seed, stretch, runs of repeated starts in it)."""
    def flush(rows):
        starts = repeated_starts([r[3] for r in rows], length)
        bounds = np.concatenate(([0], np.cumsum([len(r[3]) + 1 for r in rows])))
        starts.sort()
        cuts = np.searchsorted(starts, bounds)
        found = []
        for k, (seed, stretch, copies, data) in enumerate(rows):
            last = len(data) - length
            own = starts[cuts[k]:cuts[k + 1]] - bounds[k]
            runs = [0, last] if copies > 1 else _runs(own[own <= last])
            if runs:
                found.append((seed, stretch, runs))
        types = {"seed": pa.int64(), "stretch": pa.int64(), "runs": pa.list_(pa.int32())}
        return pa.RecordBatch.from_pydict({n: pa.array([f[i] for f in found], t) for i, (n, t) in enumerate(types.items())})

    def run(batches):
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if size >= BLOCK and row[0] != rows[-1][0]:
                    yield flush(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield flush(rows)

    return run


def _shared(folded: DataFrame) -> DataFrame:
    """The stretches whose seed occurs more than once, with the number of different ones at that seed."""
    return folded.selectExpr(
        "*", "sum(copies) OVER (PARTITION BY seed) AS places", "count(*) OVER (PARTITION BY seed) AS kinds"
    ).where("places > 1").checkpoint()


def _runs_at_seeds(mixed: DataFrame, length: int) -> DataFrame:
    """(seed, stretch, runs) from the transforms of all different stretches (seed, stretch, copies, data) of each seed."""
    together = mixed.select("seed", "stretch", "copies", "data").repartition("seed").sortWithinPartitions("seed")
    return together.mapInArrow(_transformed(length), RUNS)


def _recut(rows: DataFrame, length: int, seed: int) -> DataFrame:
    """The same result for crowded seeds: their stretches (seed, stretch, copies, data) are cut again by seeds of ``seed`` bytes.

    A seed as long as the strings themselves stands for one string, so nothing is crowded there.
    """
    whole = seed >= length

    def cut(batches):
        for batch in batches:
            rows = list(zip(*(column.to_pylist() for column in batch.columns)))
            found = [stretches(data, length, seed) for *_, data in rows]
            if not rows:
                continue
            start, end, seeds, parts = map(np.concatenate, zip(*found))
            of_row = np.repeat(np.arange(len(rows)), [len(f[0]) for f in found])
            held = [None] * len(start) if whole else [
                rows[k][3][a:b] for k, a, b in zip(of_row.tolist(), start.tolist(), end.tolist())]
            old_seed, old, copies = (np.array([r[i] for r in rows], np.int64)[of_row] for i in range(3))
            yield pa.RecordBatch.from_pydict({
                "old_seed": old_seed, "old": old, "at": start, "last": end - start - length, "seed": seeds,
                "stretch": parts, "copies": copies, "data": pa.array(held, pa.binary())})

    pieces = rows.select("seed", "stretch", "copies", "data").mapInArrow(
        cut, "old_seed bigint, old bigint, at bigint, last bigint, seed bigint, stretch bigint, copies bigint, data binary").checkpoint()
    shared = _shared(pieces.groupBy("seed", "stretch").agg(
        F.sum("copies").alias("copies"), F.first("last").alias("last"), F.first("data").alias("data")))
    runs = shared.where("kinds = 1").selectExpr("seed", "stretch", "array(0, int(last)) AS runs")
    if not whole:
        runs = runs.unionByName(_runs_at_seeds(shared.where(f"kinds BETWEEN 2 AND {MANY}"), length))
        crowded = shared.where(f"kinds > {MANY}")
        if not crowded.isEmpty():
            runs = runs.unionByName(_recut(crowded, length, length))
    placed = pieces.select("old_seed", "old", "at", "seed", "stretch").join(runs, ["seed", "stretch"])
    return placed.groupBy(F.col("old_seed").alias("seed"), F.col("old").alias("stretch")).agg(
        F.expr("flatten(collect_list(transform(runs, r -> int(r + at)))) AS runs"))


def packed_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, given_id, packed): texts as compressed UTF-8, which halves what a join has to move."""
    def run(batches):
        for batch in batches:
            packed = [zstd.compress(t.encode(), 1) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(packed, pa.binary())], [ID, "given_id", "packed"])

    return docs.select(ID, "given_id", TEXT).mapInArrow(run, "doc_id bigint, given_id bigint, packed binary")


def _with_bytes(shared: DataFrame, texts: DataFrame) -> DataFrame:
    """(seed, stretch, copies, data): the bytes of each stretch, cut from a document that holds it."""
    def run(batches):
        for batch in batches:
            rows = []
            for packed, parts in zip(batch["packed"].to_pylist(), batch["parts"].to_pylist()):
                data = zstd.decompress(packed)
                rows += [(p["seed"], p["stretch"], p["copies"], data[p["start"]:p["end"]]) for p in parts]
            if rows:
                yield pa.RecordBatch.from_pydict(dict(zip(("seed", "stretch", "copies", "data"), map(list, zip(*rows)))))

    by_document = shared.groupBy(ID).agg(
        F.collect_list(F.struct("seed", "stretch", "copies", "start", "end")).alias("parts"))
    return by_document.join(texts, ID).select("packed", "parts").mapInArrow(
        run, "seed bigint, stretch bigint, copies bigint, data binary")


def repeated_parts(docs: DataFrame, texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, parts): for each document with repeated strings, its stretches as (start, runs of starts in it).

    ``texts`` are the same documents from ``packed_texts``.
    """
    work_dir(docs.sparkSession)

    def cut(ids, texts):
        found = [stretches(t.encode(), length) for t in texts]
        columns = [np.concatenate(c) if found else [] for c in zip(*found)]
        owners = np.repeat(np.array(ids, np.int64), [len(f[0]) for f in found])
        return dict(zip((ID, "start", "end", "seed", "stretch"), (owners, *columns)))

    pieces = map_texts(docs, "doc_id bigint, start bigint, end bigint, seed bigint, stretch bigint", cut)
    folded = pieces.groupBy("seed", "stretch").agg(
        F.count("*").alias("copies"), *[F.first(c).alias(c) for c in (ID, "start", "end")])  # any one of the copies
    shared = _shared(folded)
    runs = _runs_at_seeds(_with_bytes(shared.where(f"kinds BETWEEN 2 AND {MANY}"), texts), length)
    runs = runs.unionByName(shared.where("kinds = 1").selectExpr("seed", "stretch", f"array(0, int(end - start) - {length}) AS runs"))
    crowded = shared.where(f"kinds > {MANY}")
    if not crowded.isEmpty():
        runs = runs.unionByName(_recut(_with_bytes(crowded, texts), length, (SEED + length) // 2))
    return pieces.select(ID, "start", "seed", "stretch").join(runs, ["seed", "stretch"]).groupBy(ID).agg(
        F.collect_list(F.struct("start", "runs")).alias("parts"))


def _covered(data: bytes, parts: list | None, length: int) -> np.ndarray:
    """Which bytes repeated strings cover."""
    edges = np.zeros(len(data) + 1, np.int32)
    for part in parts or ():
        runs = np.array(part["runs"]) + part["start"]
        np.add.at(edges, runs[::2], 1)
        np.add.at(edges, runs[1::2] + length, -1)
    return np.cumsum(edges[:-1]) > 0


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): every document with the bytes left after removal.

    Texts are UTF-8 bytes and strings never reach over the end of a document.
    All copies of a repeated string go, the first too. NULL and empty texts
    and texts shorter than ``length`` stay as they are.

    Inside, a hash of id and text stands for the id, so rows without an id or
    with a repeated one are told apart. Rows equal in both share their result.
    """
    plain = id_and_text(docs).select(
        F.xxhash64(ID, TEXT).alias(ID), F.col(ID).cast("long").alias("given_id"), TEXT)
    texts = packed_texts(plain)

    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, text, parts in zip(*(column.to_pylist() for column in batch.columns)):
                data = zstd.decompress(text)
                gone = _covered(data, parts, length)
                spans = int(np.count_nonzero(np.diff(gone, prepend=False) & gone))
                rows.append((doc_id, len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
            if rows:
                names = (ID, "n_bytes", "n_removed", "n_spans", "kept")
                yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows)))))

    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    parts = repeated_parts(plain, texts, length)
    return texts.join(parts, ID, "left").select("given_id", "packed", "parts").mapInArrow(run, schema)


def repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated 200-byte strings takes from every document, and a digest of what it leaves."""
    kept = without_repeats(read_table(spark, folder, "documents"))
    return kept.select(ID, "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
