"""How far the sources of a language differ in their words.

Tasks count terms in Arrow columns: texts are lower-cased, split, dictionary-encoded
and grouped, and each task merges its counts before it sends them on. The counts
of the terms that count are then dealt out in shards, and each shard adds up its part of
every pair's divergence over columns of probabilities, one column per source.

Probabilities are whole billionths with additive smoothing; a term's divergence
between p and q is floor((p - q)^2 / (p + q)). All arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.llm.tables import read_table
from shopledger.session import work_dir

LANG, SOURCE, TERM = "lang", "source", "term"
GROUP = [LANG, SOURCE]
#: Terms are runs of letters: everything but these ASCII characters, A-Z in lower case.
BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
SLICE_BYTES = 4 << 20  # text that is split at once
MERGE_ROWS = 1 << 20  # counts that a task holds before it merges or sends them
SHARD_ROWS = 500_000  # counts in a shard
BLOCK_CELLS = 1 << 21  # probabilities that are compared at once
COUNTS = pa.schema([(LANG, pa.string()), (SOURCE, pa.string()), (TERM, pa.string()), ("n", pa.int64()), ("docs", pa.int64())])


def _count(batch: pa.RecordBatch) -> pa.Table:
    """Occurrences and documents per (lang, source, term) of a batch (lang, source, text); every group also has a NULL term."""
    terms = pc.split_pattern_regex(pc.ascii_lower(batch.column(2)), BETWEEN)
    flat = pa.chunked_array([pc.list_flatten(terms)]).combine_chunks().dictionary_encode()
    in_row = pa.table({"row": pc.list_parent_indices(terms), "code": flat.indices}).group_by(["row", "code"]).aggregate([([], "count_all")])
    row = in_row["row"].combine_chunks()
    words = pa.table({
        LANG: batch.column(0).take(row), SOURCE: batch.column(1).take(row),
        "code": in_row["code"], "n": in_row["count_all"],
    }).group_by([LANG, SOURCE, "code"]).aggregate([("n", "sum"), ("n", "count")])
    named = pa.table([words[LANG], words[SOURCE], flat.dictionary.take(words["code"].combine_chunks()), words["n_sum"], words["n_count"]], schema=COUNTS)
    seen = pa.table({LANG: batch.column(0), SOURCE: batch.column(1)}).group_by(GROUP).aggregate([])
    none = pa.array([0] * len(seen), pa.int64())
    empty = pa.table([seen[LANG], seen[SOURCE], pa.nulls(len(seen), pa.string()), none, none], schema=COUNTS)
    return pa.concat_tables([named.filter(pc.not_equal(named[TERM], "")), empty])


def _merge(tables: list[pa.Table]) -> pa.Table:
    merged = pa.concat_tables(tables).group_by([LANG, SOURCE, TERM]).aggregate([("n", "sum"), ("docs", "sum")])
    return merged.select([LANG, SOURCE, TERM, "n_sum", "docs_sum"]).rename_columns(COUNTS.names)


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, rows = [], 0
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(2)), 0).to_numpy(zero_copy_only=False) + 1)
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, "right")))
            held.append(_count(batch.slice(start, stop - start)))
            rows += len(held[-1])
            start = stop
            if rows > MERGE_ROWS:
                held = [_merge(held)]
                rows = len(held[0])
                if rows > MERGE_ROWS // 2:
                    yield from held.pop().to_batches()
                    rows = 0
    if held:
        yield from _merge(held).to_batches()


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents of each term per source.

    Each (lang, source) also has a row with a NULL term and zeros, so one without
    any term is still there. NULL texts, languages and sources count as ''.
    """
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in (*GROUP, "text")])
    partial = rows.mapInArrow(_partial_counts, "lang string, source string, term string, n bigint, docs bigint")
    by_term = partial.repartition(LANG, TERM)  # all sources of a term meet, so the next two steps need no other shuffle
    return by_term.groupBy(LANG, SOURCE, TERM).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def billionths(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * count / total) for count < total, by long division, so that nothing overflows."""
    share, rest = np.zeros_like(count), count
    for _ in range(3):
        rest = rest * 1000
        digits = rest // total
        share, rest = share * 1000 + digits, rest - digits * total
    return 1 + share


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _shard_parts(most: int):
    """A function from (totals, counts) of a shard to rows (lang, source, part, item, value)."""
    def parts(totals: pa.Table, counts: pa.Table) -> pa.Table:
        out = {name: [] for name in (LANG, SOURCE, "part", "item", "value")}

        def add(source, part, items, values):
            for column, values_ in zip(out.values(), ([lang] * len(items), [source] * len(items), [part] * len(items), items, values)):
                column.extend(values_)

        lang = totals[LANG][0].as_py()
        sources = totals[SOURCE].to_pylist()
        smoothed = totals["total"].to_numpy()  # N + 2 V of each source, at least 1
        codes = pc.index_in(counts[SOURCE], value_set=totals[SOURCE].combine_chunks()).to_numpy()
        terms = pa.chunked_array(counts[TERM].chunks, pa.string()).combine_chunks().dictionary_encode()
        place, vocabulary = terms.indices.to_numpy(zero_copy_only=False), terms.dictionary
        amounts = counts["n"].to_numpy()
        overall = billionths(np.zeros(len(vocabulary), np.int64), 1)
        if len(vocabulary):
            all_n = np.zeros(len(vocabulary), np.int64)
            all_n[place] = counts["lang_n"].to_numpy()
            overall = billionths(all_n + 2, np.int64(totals["lang_total"][0].as_py()))
        order = np.argsort(place, kind="stable")
        ordered = place[order]
        sums = np.zeros((len(sources), len(sources)), np.int64)
        step = max(1, BLOCK_CELLS // len(sources))
        best = [[] for _ in sources]
        for first in range(0, len(vocabulary), step):
            size = min(step, len(vocabulary) - first)
            rows = order[np.searchsorted(ordered, first):np.searchsorted(ordered, first + size)]
            table = np.zeros((len(sources), size), np.int64)
            table[codes[rows], place[rows] - first] = amounts[rows]
            shares = billionths(table + 2, smoothed[:, None])
            for i, p in enumerate(shares):
                for j in range(i):
                    sums[i, j] += divergence(p, shares[j]).sum()
                q = overall[first:first + size]
                ahead = np.flatnonzero((table[i] > 0) & (p > q))
                values = divergence(p[ahead], q[ahead])
                if len(ahead) > most:  # all that tie with the last one stay
                    keep = values >= np.partition(values, -most)[-most]
                    ahead, values = ahead[keep], values[keep]
                best[i] += zip(values.tolist(), (ahead + first).tolist())
        sums += sums.T
        for i, source in enumerate(sources):
            add(source, "pair", sources[:i] + sources[i + 1:], np.delete(sums[i], i).tolist())
            named = sorted((-value, vocabulary[k].as_py().encode()) for value, k in best[i])[:most]
            add(source, "term", [term.decode() for _, term in named], [-value for value, _ in named])
        return pa.table(out, schema=pa.schema([(n, pa.int64() if n == "value" else pa.string()) for n in out]))

    return parts


def source_divergences(docs: DataFrame, least_docs: int = 10, most_terms: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets the sources of each language apart.

    Part ``pair`` compares a source with each other one over all terms that at least
    ``least_docs`` documents of the language use; part ``term`` lists the ``most_terms`` terms
    that the source uses more than its language does. rank counts from 1 by falling value,
    then by item. A source without terms is compared like any other; a language with one
    source has no pairs. An empty table gives no rows.

    The result has a row for each pair of sources, so a shard can hold all sources.
    """
    work_dir(docs.sparkSession)
    used = Window.partitionBy(LANG, TERM)
    kept = term_counts(docs).withColumns({"lang_docs": F.sum("docs").over(used), "lang_n": F.sum("n").over(used)}).where(
        F.col(TERM).isNull() | (F.col("lang_docs") >= least_docs)).select(*GROUP, TERM, "n", "lang_n").checkpoint()
    real = kept.where(F.col(TERM).isNotNull())
    sizes = kept.groupBy(*GROUP).agg(F.sum("n").alias("n"))
    terms = real.groupBy(LANG, TERM).agg(F.first("lang_n")).groupBy(LANG).agg(F.count("*").alias("terms"))
    in_lang = Window.partitionBy(LANG)
    totals = sizes.join(terms, LANG, "left").withColumn("terms", F.expr("coalesce(terms, 0L)")).select(
        *GROUP, F.expr("greatest(n + 2 * terms, 3L)").alias("total"),
        F.greatest(F.sum("n").over(in_lang) + 2 * F.col("terms"), F.lit(3)).alias("lang_total"))
    shards = 1 + real.count() // SHARD_ROWS
    spread = totals.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    spread = spread.toDF(*spread.columns)  # columns apart from those of the counts
    dealt = real.withColumn("shard", F.pmod(F.xxhash64(TERM), F.lit(shards)).cast("int"))
    found = spread.groupBy(LANG, "shard").cogroup(dealt.groupBy(LANG, "shard")).applyInArrow(
        _shard_parts(most_terms), "lang string, source string, part string, item string, value bigint")
    summed = found.groupBy(*GROUP, "part", "item").agg(F.sum("value").alias("value"))
    ranked = Window.partitionBy(*GROUP, "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(ranked)).where(f"part = 'pair' OR rank <= {int(most_terms)}")


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The divergences between the sources of all documents."""
    return source_divergences(read_table(spark, folder, "documents"))
