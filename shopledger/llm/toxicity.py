"""Toxicity by compression distance: which dictionary shortens a text more.

Two zstandard dictionaries are trained from labelled documents. The ordinary
one holds text of ordinary documents. The toxic one holds the same text and the
word fragments that tell toxic documents from ordinary ones, so any gain of
the second over the first comes from such fragments alone. Each text is cut
into short windows, each window is compressed with both, and the largest and
the summed gain of a document become a probability by a calibrated logistic
curve. Characters take two bytes, so that a match of a short word saves more
than it costs.

This is done in two encodings. Plain characters find an insult anywhere in a
word. They miss a telling beginning whose letters are common inside ordinary
words, as those match just as well. So characters are also encoded together with
the word before them, where only equal beginnings of words match. The higher of
the two probabilities counts.

Training reads a bounded sample of labelled documents; scoring covers every
window of every text.
"""

from __future__ import annotations

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.tables import ID, TEXT, fold, id_and_text, map_texts, read_table
from shopledger.session import work_dir

SAMPLE = 4000  # labelled documents read for training, at most
FRAGMENTS = (5, 8)  # lengths of the stretches that are compared between the two classes
ORDINARY_CHARS, PASSAGE = 200_000, 900  # a sample of ordinary text; telling parts all count
WINDOW = 64
EVIDENCE, COPIES = 14, 150
WORD = re.compile(r"\w+")
WIDE = re.compile("[^\0-￿]")
IN_WORD = np.array([WORD.match(chr(c)) is not None for c in range(1 << 16)])
PLACES = np.random.default_rng(3).integers(1, 1 << 63, 4096, np.uint64) | np.uint64(1)  # a factor per place in a word
CHANCE = 4  # bytes a window can gain by word beginnings that say nothing; chosen by cross-validation on training rows
CURVES = ([0, 1, 2], [0, 3, 4, 5])  # columns of ``_curve_input`` for each encoding
COMPRESSION = dict(
    window_log=20, hash_log=17, chain_log=18, search_log=4, min_match=7, strategy=zstd.STRATEGY_GREEDY,
    write_content_size=False, write_dict_id=False, write_checksum=False, format=zstd.FORMAT_ZSTD1_MAGICLESS,
)


def fragments(text: str) -> set[str]:
    """Stretches of each length in ``FRAGMENTS`` within the text's words, with the spaces around them."""
    return {padded[i:j] for padded in _padded_words(text) for i, j in _stretches(padded)}


def telling_parts(text: str, telling: set[str]) -> set[str]:
    """The longest parts of the text's words that telling fragments cover."""
    parts = set()
    for padded in _padded_words(text):
        start = end = 0
        for i, j in sorted(s for s in _stretches(padded) if padded[s[0]:s[1]] in telling):
            if i > end and end:
                parts.add(padded[start:end])
            if i > end or not end:
                start = i
            end = max(end, j)
        if end:
            parts.add(padded[start:end])
    return parts


def _padded_words(text: str) -> set[str]:
    return {f" {word} " for word in WORD.findall(text.lower())}


def _stretches(padded: str) -> list[tuple[int, int]]:
    return [(i, i + n) for n in FRAGMENTS for i in range(len(padded) - n + 1)]


def two_bytes(text: str) -> bytes:
    return WIDE.sub("�", text.lower()).encode("utf-16-le", "surrogatepass")


def by_word_start(text: str) -> bytes:
    """Two bytes per character as well; a character of a word becomes a hash of the word up to it."""
    units = np.frombuffer(two_bytes(text), "<u2")
    inside, place = IN_WORD[units], np.arange(len(units))
    before = np.maximum.accumulate(np.where(inside, -1, place))  # the last place outside words
    factor = PLACES[np.minimum(place - before, len(PLACES) - 1)]
    sums = np.cumsum(np.where(inside, (units + np.uint64(1)) * factor, np.uint64(0)), dtype=np.uint64)
    hashes = sums - np.concatenate((np.zeros(1, np.uint64), sums))[before + 1]
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return np.where(inside, hashes >> np.uint64(48), units).astype("<u2").tobytes()


class CompressionClassifier:
    """Scores texts by what the toxic dictionary saves over the ordinary one."""

    def __init__(self, ordinary: str, toxic: str):
        self.ordinary, self.toxic = ordinary, toxic
        self.level(0.0)

    def level(self, intercept: float) -> None:
        """Give every text the same score."""
        self.weights = ((intercept, 0.0, 0.0, 0.0, 0.0, 0.0),) * len(CURVES)

    def __getstate__(self):
        return {"ordinary": self.ordinary, "toxic": self.toxic, "weights": self.weights}

    @cached_property
    def compressors(self) -> list[tuple[zstd.ZstdCompressor, zstd.ZstdCompressor]]:
        """Per encoding, one compressor with the ordinary dictionary and one with the toxic one."""
        ordinary, toxic = by_word_start(self.ordinary), by_word_start(f"\n{self.toxic}")
        return [
            (_compressor(two_bytes(self.ordinary)), _compressor(two_bytes(f"{self.toxic}\n{self.ordinary}"))),
            # the search meets the latest text first; zeros keep the distances to the ordinary text equal
            (_compressor(ordinary + bytes(len(toxic)), search_log=6), _compressor(ordinary + toxic, search_log=6)),
        ]

    def gains(self, text: str) -> tuple[float, ...]:
        """Per encoding the largest and the summed gain, in bytes, over the text's windows, then the number of windows.

        Windows end at spaces.
        """
        data, starts, at = two_bytes(text), [0], 0
        flat = WIDE.sub("�", text.lower())
        while 0 <= (at := flat.find(" ", at + WINDOW)):
            starts.append(2 * at)
        if not data:
            return (0.0,) * 5
        bounds = np.array([*starts, len(data)], "<u8")
        segments = np.stack([bounds[:-1], np.diff(bounds)], 1)
        segments, found = segments[segments[:, 1] > 0], []
        for encoded, pair, chance in zip((data, by_word_start(text)), self.compressors, (0, CHANCE)):
            plain, toxic = (
                np.array([len(part) for part in c.multi_compress_to_buffer(
                    zstd.BufferWithSegments(encoded, segments.tobytes()))])
                for c in pair
            )
            gain = np.maximum(plain - toxic - chance, 0)
            found += [float(gain.max()), float(gain.sum())]
        return (*found, float(len(segments)))

    def calibrate(self, gains: list[tuple[float, ...]], labels: list[int], rounds: int = 50) -> None:
        """Fit a logistic curve per encoding from gains to a probability by Newton steps with a small penalty."""
        inputs, y, weights = _curve_input(np.array(gains)), np.array(labels, float), []
        for columns in CURVES:
            x, w = inputs[:, columns], np.zeros(len(columns))
            penalty = np.diag([1e-6] + [0.1] * (len(columns) - 1))
            for _ in range(rounds):
                p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
                step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
                w = w + step
                if np.abs(step).max() < 1e-6:
                    break
            full = np.zeros(inputs.shape[1])
            full[columns] = w
            weights.append(tuple(full))
        self.weights = tuple(weights)

    def scores(self, texts: list[str]) -> list[float]:
        if not texts:
            return []
        z = (_curve_input(np.array([self.gains(t) for t in texts])) @ np.array(self.weights).T).max(1)
        return (1 / (1 + np.exp(-np.clip(z, -30, 30)))).tolist()


def _compressor(content: bytes, **changed: int) -> zstd.ZstdCompressor:
    settings = zstd.ZstdCompressionParameters(**COMPRESSION | changed)
    dictionary = zstd.ZstdCompressionDict(content or bytes(8), dict_type=zstd.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstd.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def _curve_input(gains: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(gains)), np.log1p(gains)])


def train_toxicity(docs: DataFrame, labelled: DataFrame, sample: int = SAMPLE) -> CompressionClassifier:
    """Train on at most ``sample`` documents of ``labelled`` (doc_id, label 0 or 1), chosen by a hash of their ids.

    A fragment is telling when its share among toxic documents exceeds its
    share among ordinary ones clearly, by a log-likelihood ratio of ``EVIDENCE``
    and one more per ``COPIES`` documents, since copies of a document repeat its
    chance words. Words with telling fragments are left out of ordinary text.
    Without documents of both classes every score is 0.5 or the one label seen.
    """
    work_dir(docs.sparkSession)
    chosen = labelled.where("label IN (0, 1)").orderBy(F.xxhash64(ID), ID).limit(sample)
    rows = id_and_text(docs).join(F.broadcast(chosen), ID).select(
        F.col("label").cast("long").alias(ID), TEXT
    ).checkpoint()
    size = {r[0]: r[1] for r in rows.groupBy(ID).count().collect()}
    toxic, ordinary = size.get(1, 0), size.get(0, 0)
    if not toxic or not ordinary:
        model = CompressionClassifier("", "")
        model.level(30.0 if toxic else -30.0 if ordinary else 0.0)
        return model

    def count(labels, texts):
        pairs = [(label, f) for label, text in zip(labels, texts) for f in fragments(text)]
        return {"label": [p[0] for p in pairs], "part": [p[1] for p in pairs]}

    counts = map_texts(rows, "label bigint, part string", count).groupBy("part").agg(
        F.sum("label").alias("a"), F.sum(1 - F.col("label")).alias("b")
    )
    least = EVIDENCE + (toxic + ordinary) / COPIES
    telling = {
        r.part for r in counts.where(f"a >= 2 AND a * {ordinary} > 5 * b * {toxic}").where(
            F.expr(_likelihood_ratio(toxic, ordinary)) > least).collect()
    }

    def cut(labels, texts):
        parts = [p for label, text in zip(labels, texts) if label for p in telling_parts(text, telling)]
        return {"part": parts}

    parts = map_texts(rows, "part string", cut).groupBy("part").count().orderBy(F.desc("count"), "part")
    toxic_text = "|".join(r.part for r in reversed(parts.collect()))
    passages = rows.where(f"{ID} = 0").orderBy(F.xxhash64(TEXT)).limit(2 * ORDINARY_CHARS // PASSAGE).selectExpr(
        f"substring({TEXT}, 1 + pmod(xxhash64({TEXT}), greatest(1, length({TEXT}) - {PASSAGE})), {PASSAGE})"
    )
    plain = [w for r in passages.collect() for w in r[0].lower().split(" ") if not fragments(w) & telling]
    ordinary_text = " ".join(plain)[:ORDINARY_CHARS]
    model = CompressionClassifier(ordinary_text, toxic_text)

    def measure(labels, texts):
        return {"label": labels, "gains": [model.gains(t) for t in texts]}

    seen = map_texts(rows, "label bigint, gains array<double>", measure).collect()
    model.calibrate([r["gains"] for r in seen], [r["label"] for r in seen])
    return model


def _likelihood_ratio(toxic: int, ordinary: int) -> str:
    """G statistic of a fragment in ``a`` toxic and ``b`` ordinary documents, as SQL."""
    total = toxic + ordinary
    cells = [
        ("a", f"{toxic} * (a + b) / {total}"), (f"({toxic} - a)", f"{toxic} * ({total} - a - b) / {total}"),
        ("b", f"{ordinary} * (a + b) / {total}"), (f"({ordinary} - b)", f"{ordinary} * ({total} - a - b) / {total}"),
    ]
    return "2 * (" + " + ".join(f"if({seen} > 0, {seen} * ln({seen} / ({due})), 0)" for seen, due in cells) + ")"


def score_toxicity(docs: DataFrame, model: CompressionClassifier) -> DataFrame:
    """(doc_id, score) for every row; a NULL text counts as empty and scores as a text without any gain."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def work(ids, texts):
        return {ID: ids, "score": held.value.scores(texts)}

    return map_texts(id_and_text(docs), "doc_id bigint, score double", work)


def keep_ordinary(docs: DataFrame, model: CompressionClassifier, limit: float = 0.7) -> DataFrame:
    """The rows of ``docs``, all columns as they are, that score below ``limit``."""
    held, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(TEXT)

    def run(batches):
        for batch in batches:
            scores = held.value.scores([t or "" for t in batch.column(at).to_pylist()])
            yield batch.filter(pa.array([s < limit for s in scores], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from labelled rows outside fold 1 of 3."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").selectExpr(ID, "toxic AS label").where(fold(ID, 3) != 1)
    return score_toxicity(docs, train_toxicity(docs, labels)).select(
        ID, (fold(ID, 3) == 1).alias("held_out"), "score", F.expr("int(score >= 0.7)").alias("predicted")
    )
