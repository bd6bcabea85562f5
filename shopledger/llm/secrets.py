"""Secret scans: long mixed strings and assigned values as candidates, a random forest against false alarms.

A candidate is a run of at least 16 letters, digits and key characters with a
digit in it, or any value assigned to a name with a secret word in it, such as
the one after "password =", whatever its length and characters. The forest
judges it by its length, how often it changes between letters, capitals and
digits, how much of it common words cover, whether it is part of a path, and
the words before it. It learns from findings that people have labelled. Texts
and features stay in Spark SQL.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.sql import raw_text
from shopledger.llm.personal_data import located
from shopledger.llm.tables import ID, TEXT, id_and_text

CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+"
#: Words that identifiers, paths and prose are made of.
COMMON = ("the", "and", "for", "test", "example", "config", "user", "file", "name", "home", "lib", "src", "index", "image",
          "static", "data", "version", "build", "page", "item", "node", "main", "http", "www", "com", "org", "usr", "bin")
#: Words before a secret, and words before a harmless digest or number.
SECRET_WORDS = ("password", "passwd", "pwd", "secret", "token", "key", "auth", "credential", "bearer")
HARMLESS_WORDS = ("commit", "sha", "md5", "hash", "checksum", "digest", "revision", "uuid", "etag")
#: A name with a secret word up to its value, and that whole assignment. Punctuation that ends a bare value is not part of it.
#: A secret word counts as a whole part of a name: in "api_key" and "apiKey", not in "monkey" or "author".
NAMED = (f"(?:(?<![A-Za-z])(?i:{'|'.join(SECRET_WORDS)})|(?<=[a-z])(?:{'|'.join(w.capitalize() for w in SECRET_WORDS)}))(?![a-z])")
ASSIGNS = (NAMED + r"[A-Za-z0-9_-]{0,20}+[\x22\x27]?+\s{0,9}+[:=]{1,2}+>?+\s{0,9}+")
ASSIGNED = ASSIGNS + (r"(?:\x22[^\x22\s]+|\x27[^\x27\s]+|"
                      r"[^\s\x22\x27](?:\S*[^\s\x22\x27,;.)\]}>])?)")
NEARBY = 30
FEATURES = {
    "size": "double(length(found))",
    "changes": "size(regexp_extract_all(found, '[0-9]+|[a-z]+|[A-Z]+', 0)) / length(found)",
    "digits": "length(regexp_replace(found, '[^0-9]', '')) / length(found)",
    "capitals": "length(regexp_replace(found, '[^A-Z]', '')) / length(found)",
    "distinct": "size(array_distinct(split(found, ''))) / length(found)",
    "common": f"1 - length(regexp_replace(lower(found), '{'|'.join(COMMON)}', '')) / length(found)",
    "path": r"double(contains(found, '/') OR regexp_like(before, r'[/\\.]$') OR regexp_like(after, r'^[/\\.][A-Za-z]'))",
    "secret_word": f"double(regexp_like(before, {raw_text(NAMED)}))",
    "harmless_word": f"double(regexp_like(lower(before), '{'|'.join(HARMLESS_WORDS)}'))",
}


def secret_candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end, found, before, after) for every candidate; positions are code points, the end exclusive.

    Of a run and an assigned value that start together the longer one counts.
    """
    value = f"regexp_replace(f.found, {raw_text('^' + ASSIGNS + '[\\x22\\x27]?+')}, '')"
    assigned = (f"transform({located('key', ASSIGNED, 0)}, f -> named_struct('start', f.end - length({value}), "
                f"'ord', f.ord, 'kind', f.kind, 'end', f.end, 'found', {value}))")
    together = "o.start = f.start AND o.end"
    spans = id_and_text(docs).select(
        ID, TEXT, F.expr(located("key", CANDIDATE, 0)).alias("runs"), F.expr(assigned).alias("assigned")
    ).withColumn("f", F.expr(
        f"explode(concat(filter(runs, f -> NOT exists(assigned, o -> {together} > f.end)), "
        f"filter(assigned, f -> NOT exists(runs, o -> {together} >= f.end))))"))
    return spans.selectExpr(
        ID, "f.start", "f.end", "f.found",
        f"substring({TEXT}, greatest(1, f.start + 1 - {NEARBY}), least(f.start, {NEARBY})) AS before",
        f"substring({TEXT}, f.end + 1, {NEARBY}) AS after",
    )


def fit_forest(findings: DataFrame, trees: int = 30, depth: int = 6) -> PipelineModel | None:
    """Train on labelled findings (found, before, after, label 0 or 1); None when both labels are not there."""
    rows = findings.where("label IN (0, 1)").selectExpr("double(label) AS label", *_features()).checkpoint()
    if rows.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(featuresCol="x", labelCol="label", numTrees=trees, maxDepth=depth, seed=7)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="x")
    return PipelineModel([assembler, forest.fit(assembler.transform(rows))])


def _features() -> list[str]:
    return [f"{sql} AS {name}" for name, sql in FEATURES.items()]


def secrets(docs: DataFrame, forest: PipelineModel | None, least: float = 0.5) -> DataFrame:
    """(doc_id, start, end, shown, score) of every candidate the forest takes for a secret.

    ``shown`` is the first four characters. Without a forest every candidate
    counts, with score 1. NULL and empty texts have no candidates.
    """
    rows = secret_candidates(docs)
    shown = "concat(left(found, 4), '...') AS shown"
    if forest is None:
        return rows.selectExpr(ID, "start", "end", shown, "1D AS score")
    judged = forest.transform(rows.selectExpr(ID, "start", "end", shown, *_features()))
    return judged.withColumn("score", vector_to_array("probability")[1]).where(F.col("score") >= least).select(
        ID, "start", "end", "shown", "score")
