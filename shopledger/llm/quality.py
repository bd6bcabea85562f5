"""Document quality by a regularised quadratic discriminant.

Each text becomes a few statistics (shares of letters, digits and signs, word
lengths, repetition) on a log scale. Both classes get a mean and a covariance
that is shrunk towards the common covariance and towards a multiple of the
identity, so that few labelled rows suffice. A score is the logistic of the
difference between the classes' log densities: Mahalanobis distances by cached
Cholesky factors, log determinants and log class shares.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.tables import ID, fold, id_and_text, map_texts, read_table
from shopledger.session import work_dir

#: Classes of bytes whose shares are statistics of a text.
KINDS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" ",
    "line": b"\n\r",
    "stop": b".,;:'?-\"()",
    "sign": bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'?-\"()"),
}
STATISTICS = ("words", "word_length", "distinct", *(k for k in KINDS if k != "lower"), "other")
KIND_OF = np.full(256, len(KINDS), np.uint8)
for _k, _chars in enumerate(KINDS.values()):
    KIND_OF[list(_chars)] = _k


def statistics(text: str) -> list[float]:
    """The transformed statistics of one text, in the order of ``STATISTICS``."""
    data = text.encode("utf-8", "replace")
    tokens = data.split()
    counts = np.bincount(KIND_OF[np.frombuffer(data, np.uint8)], minlength=len(KINDS) + 1)
    shares = np.log((counts[1:] + 0.5) / (len(data) + 20))
    n = len(tokens)
    return [
        np.log1p(n),
        np.log((len(data) + 1) / (n + 1)),
        np.log((len(set(tokens)) + 1) / (n + 1)),
        *shares,
    ]


def text_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, x array<double>) for every row; a NULL text counts as empty."""
    def work(ids, texts):
        return {ID: ids, "x": [statistics(t) for t in texts]}

    return map_texts(id_and_text(docs), "doc_id bigint, x array<double>", work)


class QuadraticDiscriminant:
    """Two normal densities over text statistics; ``score`` is the probability of class 1."""

    def __init__(self, moments: dict[int, tuple[float, np.ndarray, np.ndarray]], pool: float, ridge: float):
        """``moments`` holds, per class, the number of rows, the sum of x and the sum of x times its transpose."""
        self.classes = {}
        total = sum(n for n, _, _ in moments.values())
        self.constant = (moments.get(1, (0,))[0] / total) if total else 0.5
        if len(moments) < 2:
            return
        means = {k: s / n for k, (n, s, _) in moments.items()}
        scatter = {k: q - np.outer(s, s) / n for k, (n, s, q) in moments.items()}
        common = sum(scatter.values()) / total
        for k, (n, _, _) in moments.items():
            cov = (1 - pool) * scatter[k] / n + pool * common
            cov = (1 - ridge) * cov + ridge * np.trace(cov) / len(cov) * np.eye(len(cov))
            factor = np.linalg.cholesky(cov)
            offset = np.log(n / total) - np.log(np.diag(factor)).sum()
            self.classes[k] = (means[k], np.linalg.inv(factor), offset)

    def score(self, x: np.ndarray) -> np.ndarray:
        if not self.classes:
            return np.full(len(x), self.constant)
        log = {k: o - 0.5 * (((x - m) @ f.T) ** 2).sum(1) for k, (m, f, o) in self.classes.items()}
        return 1 / (1 + np.exp(np.clip(log[0] - log[1], -700, 700)))


def fit_quality(stats: DataFrame, labelled: DataFrame, pool: float = 0.1, ridge: float = 0.01) -> QuadraticDiscriminant:
    """Fit on all rows of ``labelled`` (doc_id, label 0 or 1); only one row of sums per class reaches the driver.

    Without rows of both classes every score is the share of class 1, or 0.5
    when nothing is labelled.
    """
    size = len(STATISTICS)
    rows = stats.join(labelled.where("label IN (0, 1)"), ID)
    sums = [F.sum(F.expr(f"x[{i}]")) for i in range(size)]
    squares = [F.sum(F.expr(f"x[{i}] * x[{j}]")) for i in range(size) for j in range(i + 1)]
    moments = {}
    for row in rows.groupBy("label").agg(F.count("*"), *sums, *squares).collect():
        label, n, *values = row
        square = np.zeros((size, size))
        square[np.tril_indices(size)] = values[size:]
        moments[int(label)] = (n, np.array(values[:size]), square + np.tril(square, -1).T)
    return QuadraticDiscriminant(moments, pool, ridge)


def score_quality(stats: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """(doc_id, score) for every row of statistics."""
    held = stats.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            x = np.array(batch["x"].to_pylist(), float).reshape(-1, len(STATISTICS))
            yield batch.select([ID]).append_column("score", pa.array(held.value.score(x)))

    return stats.mapInArrow(run, "doc_id bigint, score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled rows outside fold 0 of 5."""
    work_dir(spark)
    stats = text_statistics(read_table(spark, folder, "documents")).checkpoint()  # texts are read once
    labels = read_table(spark, folder, "labels").selectExpr(ID, "quality AS label").where(fold(ID, 5) != 0)
    scored = score_quality(stats, fit_quality(stats, labels))
    return scored.select(
        ID, (fold(ID, 5) == 0).alias("held_out"), "score", F.expr("int(score >= 0.3)").alias("predicted")
    )
