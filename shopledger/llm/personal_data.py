"""Personal data in texts: exact patterns, plus spans learned by weak supervision.

E-mail addresses, IP addresses, payment card numbers and international phone
numbers have exact rules, and their spans are always reported. Looser
candidates (a phone number without its country code, an address written with
"at" and "dot", a card number with a wrong check digit) are judged by three
labelers that vote yes, no or not at all: a pattern, a gazetteer of known
prefixes and endings, and the words nearby. Expectation-maximisation over the
counts of vote patterns estimates how reliable each labeler is, and a logistic
span classifier is trained on the resulting probabilities. Only classes of
votes and features reach the driver, a few hundred rows at any scale.

All of it is Spark SQL: texts stay in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.functions.sql import raw_text, text, text_list
from shopledger.llm.tables import ID, TEXT, read_table
from shopledger.session import work_dir

KINDS = ("email", "ip", "card", "phone")

#: Exact patterns. Possessive repeats and the checks before the first character
#: keep long runs of letters or digits linear; they match what the plain forms match.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Looser forms of the same kinds, whose spans the classifier decides.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++ ?[(\[](?:at|AT)[)\]] ?[A-Za-z0-9-]++(?: ?[(\[](?:dot|DOT)[)\]] ?[A-Za-z0-9-]++)++",
    "card": r"(?<![0-9A-Za-z.+-])(?:[0-9]{4}[ .-]?){3}[0-9]{4}(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z.+)-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z-])",
}
#: Words near a span that speak for its kind, and words that speak for another meaning.
CONTEXT = {
    "email": ("mail", "contact", "write", "reach", "address"),
    "card": ("card", "visa", "credit", "debit", "payment", "mastercard"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "contact"),
}
OTHER_MEANING = ("version", "isbn", "order", "serial", "invoice", "item", "total", "ref", "page", "sku")
#: Endings of hosts, first digits of card issuers and area codes never given to subscribers.
HOST_ENDINGS = ("com", "org", "net", "edu", "gov", "io", "info", "de", "fr", "es", "uk")
ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
NO_AREA = ("0", "1", "555", "911")

NEARBY = 40
LABELERS = ("pattern", "gazetteer", "context")
FEATURES = ("is_email", "is_card", "digits", "separators", "known_prefix", "near_word", "other_word")


def _digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]', '')"


def _luhn(digits: str) -> str:
    """Whether a string of digits passes the Luhn check; every second digit from the right counts double."""
    digit = f"int(substring({digits}, length({digits}) - i, 1))"
    return (f"aggregate(sequence(0, length({digits}) - 1), 0, (s, i) -> s + if(i % 2 = 0, {digit}, "
            f"2 * {digit} - if({digit} > 4, 9, 0))) % 10 = 0")


def _valid(kind: str, found: str) -> str:
    """The rule that a match of an exact pattern has to pass."""
    if kind == "ip":
        part = "trim(LEADING '0' FROM p)"
        return f"forall(split({found}, '[.]'), p -> length({part}) <= 3 AND coalesce(try_cast({part} AS int), 0) <= 255)"
    if kind == "card":
        return f"if(length({_digits(found)}) BETWEEN 12 AND 19, {_luhn(_digits(found))}, false)"
    if kind == "phone":
        return f"length({_digits(found)}) BETWEEN 9 AND 15"
    return "true"


def located(kind: str, pattern: str, order: int) -> str:
    """All matches of a pattern as structs (start, ord, kind, end, found), from the texts between the matches."""
    matches = f"regexp_extract_all({TEXT}, {raw_text(pattern)}, 0)"
    gaps = f"split({TEXT}, {raw_text(pattern)}, -1)"
    step = (f"named_struct('at', s.at + length(p.gap) + length(p.found), 'spans', concat(s.spans, array(named_struct("
            f"'start', s.at + length(p.gap), 'ord', {order}, 'kind', {text(kind)}, "
            f"'end', s.at + length(p.gap) + length(p.found), 'found', p.found))))")
    none = "cast(array() AS array<struct<start: int, ord: int, kind: string, end: int, found: string>>)"
    pairs = f"filter(transform(arrays_zip({gaps}, {matches}), p -> named_struct('gap', p['0'], 'found', p['1'])), p -> p.found IS NOT NULL)"
    return (f"if(regexp_like({TEXT}, {raw_text(pattern)}), aggregate({pairs}, named_struct('at', 0, 'spans', {none}), "
            f"(s, p) -> {step}, s -> s.spans), {none})")


def with_spans(docs: DataFrame) -> DataFrame:
    """Add ``base`` (exact spans in order) and ``loose`` (candidates apart from them) to rows with a text column.

    Starts and ends are code points, the end exclusive. A NULL text has no spans.
    """
    base = ", ".join(
        f"filter({located(k, PATTERNS[k], i)}, f -> {_valid(k, 'f.found')})" for i, k in enumerate(KINDS)
    )
    loose = ", ".join(located(k, LOOSE[k], KINDS.index(k)) for k in LOOSE)
    near = f"lower(concat(substring({TEXT}, greatest(1, f.start + 1 - {NEARBY}), least(f.start, {NEARBY})), ' ', " \
           f"substring({TEXT}, f.end + 1, {NEARBY})))"
    apart = "filter(loose_, f -> NOT exists(base, b -> b.start < f.end AND f.start < b.end))"
    return (
        docs.withColumn("base", F.expr(f"coalesce(array_sort(concat({base})), array())"))
        .withColumn("loose_", F.expr(f"coalesce(concat({loose}), array())"))
        .withColumn("loose", F.expr(f"transform({apart}, f -> named_struct('start', f.start, 'ord', f.ord, "
                                    f"'kind', f.kind, 'end', f.end, 'found', f.found, 'near', {near}))"))
        .drop("loose_")
    )


def _judged(f: str) -> tuple[dict[str, str], dict[str, str]]:
    """Votes (1 yes, 0 no, -1 none) and features of a candidate ``f``, as SQL."""
    digits = _digits(f"{f}.found")
    cases = lambda parts: "CASE " + f"{f}.kind " + " ".join(f"WHEN {text(k)} THEN {v}" for k, v in parts.items()) + " END"
    near = lambda words: f"regexp_like({f}.near, {raw_text('(' + '|'.join(words) + ')')})"
    starts = lambda value, heads: f"exists(array({text_list(heads)}), h -> startswith({value}, h))"
    ends = f"exists(array({text_list(HOST_ENDINGS)}), h -> endswith(lower({f}.found), h))"
    shape = cases({"email": "true", "card": _luhn(digits), "phone": f"length({digits}) = 10"})
    known = cases({"email": ends, "card": starts(digits, ISSUERS), "phone": f"NOT {starts(digits, NO_AREA)}"})
    word, other = cases({k: near(v) for k, v in CONTEXT.items()}), near(OTHER_MEANING)
    votes = {
        "pattern": f"int({shape})", "gazetteer": f"int({known})",
        "context": f"CASE WHEN {word} AND NOT {other} THEN 1 WHEN {other} AND NOT {word} THEN 0 ELSE -1 END",
    }
    features = {
        "is_email": f"double({f}.kind = 'email')", "is_card": f"double({f}.kind = 'card')",
        "digits": f"least(length({digits}), 20) / 20D",
        "separators": f"least(length({f}.found) - length(regexp_replace({f}.found, '[ ().-]', '')), 10) / 10D",
        "known_prefix": f"double({known})", "near_word": f"double({word})", "other_word": f"double({other})",
    }
    return votes, features


@dataclass(frozen=True)
class SpanModel:
    """Weights of the logistic span classifier; without candidates to learn from it accepts none."""

    intercept: float = -30.0
    weights: tuple[float, ...] = (0.0,) * len(FEATURES)
    accept: float = 0.8

    def accepts(self, f: str) -> str:
        _, features = _judged(f)
        total = " + ".join(f"{w!r}D * {features[n]}" for n, w in zip(FEATURES, self.weights))
        return f"{self.intercept!r}D + {total} >= {log(self.accept / (1 - self.accept))!r}D"


def reliabilities(counts: dict[tuple[int, ...], float], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability of each vote pattern to be personal data, by expectation-maximisation.

    Each labeler has a rate of yes votes on true and on false candidates; a
    missing vote says nothing. The start takes labelers to be right in 4 of 5 cases.
    """
    total = sum(counts.values())
    share, yes = 0.5, [[0.2, 0.8] for _ in LABELERS]
    belief: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes in counts:
            odds = [1 - share, share]
            for vote, rate in zip(votes, yes):
                if vote >= 0:
                    odds = [o * (r if vote else 1 - r) for o, r in zip(odds, rate)]
            belief[votes] = odds[1] / sum(odds)
        share = (sum(n * belief[v] for v, n in counts.items()) + 1) / (total + 2)
        for k, side in product(range(len(LABELERS)), (0, 1)):
            weight = {v: n * (belief[v] if side else 1 - belief[v]) for v, n in counts.items() if v[k] >= 0}
            prior = 0.8 if side else 0.2  # worth ten votes, so that rare candidates cannot turn a labeler around
            yes[k][side] = (sum(w for v, w in weight.items() if v[k]) + 10 * prior) / (sum(weight.values()) + 10)
    return belief


def fit_span_model(spans: DataFrame) -> SpanModel:
    """Train on all loose candidates of ``spans`` (see ``with_spans``)."""
    votes, features = _judged("f")
    rows = spans.selectExpr("explode(loose) AS f").selectExpr(
        *[f"{v} AS {k}" for k, v in votes.items()], *[f"{v} AS {k}" for k, v in features.items()]
    ).groupBy(*LABELERS, *FEATURES).count().checkpoint()
    counts = {tuple(r[k] for k in LABELERS): r["n"] for r in rows.groupBy(*LABELERS).agg(F.sum("count").alias("n")).collect()}
    if not counts:
        return SpanModel()
    belief = reliabilities(counts)
    known = spans.sparkSession.createDataFrame(
        [(*v, float(label), p if label else 1 - p) for v, p in belief.items() for label in (0, 1)],
        ", ".join(f"{k} int" for k in LABELERS) + ", label double, share double",
    )
    weighted = rows.join(F.broadcast(known), list(LABELERS)).withColumn("weight", F.expr("share * count"))
    data = VectorAssembler(inputCols=list(FEATURES), outputCol="x").transform(weighted)
    model = LogisticRegression(featuresCol="x", labelCol="label", weightCol="weight", regParam=0.01).fit(data)
    return SpanModel(float(model.intercept), tuple(float(w) for w in model.coefficients))


def all_spans(model: SpanModel) -> Column:
    """Exact spans and accepted candidates of a row from ``with_spans``, in order."""
    plain = "f -> named_struct('start', f.start, 'ord', f.ord, 'kind', f.kind, 'end', f.end)"
    return F.expr(f"array_sort(concat(transform(base, {plain}), transform(filter(loose, f -> {model.accepts('f')}), {plain})))")


def mask_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """The rows of ``docs``, all columns as they are, with each span in the text replaced by its kind, as in [EMAIL].

    Of overlapping spans the first counts; what a later one adds is covered too.
    """
    cut = (f"aggregate(spans, named_struct('at', 0, 'out', ''), (s, f) -> if(f.end <= s.at, s, named_struct('at', f.end, "
           f"'out', concat(s.out, if(f.start >= s.at, concat(substring({TEXT}, s.at + 1, f.start - s.at), '[', "
           f"upper(f.kind), ']'), '')))), s -> concat(s.out, substring({TEXT}, s.at + 1)))")
    rows = docs.select(TEXT, F.struct("*").alias("row"))
    marked = with_spans(rows).withColumn("spans", all_spans(model))
    masked = F.expr(f"if(size(spans) > 0, {cut}, {TEXT})")
    return marked.select(*[masked.alias(c) if c == TEXT else F.col("row")[c].alias(c) for c in docs.columns])


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and digest of the exact spans, and all spans as kind:start:end."""
    work_dir(spark)
    docs = read_table(spark, folder, "documents").select(ID, TEXT)
    found = with_spans(docs).drop(TEXT).checkpoint()  # texts are scanned once
    joined = lambda spans: f"array_join(transform({spans}, f -> concat_ws(':', f.kind, f.start, f.end)), ',')"
    return found.withColumn("spans_", all_spans(fit_span_model(found))).selectExpr(
        ID, *[f"size(filter(base, f -> f.kind = {text(k)})) + 0L AS n_{k}" for k in KINDS],
        f"sha2({joined('base')}, 256) AS base_sha256", f"{joined('spans_')} AS spans",
    )
