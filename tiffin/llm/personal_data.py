"""Personal data in texts, by weak supervision.

Patterns propose spans. Three labelers vote on each: the pattern's own check
(such as a card number's check digit), a gazetteer (domain endings, number
ranges in use), and the neighbouring words. No labels exist, so expectation
maximisation finds how reliable each labeler is from where they agree, and
how likely each combination of votes means personal data. Those likelihoods
train a logistic classifier on the look of a span and its surroundings, which
decides about spans that the pattern's own check rejects. Spans that pass the
check always count.

All work on texts is done by SQL functions. Only counts of vote and feature
combinations, whose number is fixed, come to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tiffin.llm.store import stored

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"
# A match can only begin where a run of its first characters does, or where the last match ended. Saying so, and never giving back what was matched, keeps the time in proportion to the text.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++\.(?={_LABEL})(?:(?!\.(?!{_LABEL}))[A-Za-z0-9.-])++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:(?![\x20-](?![0-9]))[0-9\x20-])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOCAL_PHONE = r"(?<![0-9+])(?<!\+[0-9]{1,3}[\x20.-]?)\([0-9]{3}\)[\x20.-]?[0-9]{3}[\x20.-][0-9]{4}(?![0-9])"
"""Phone numbers without a country code; only votes can accept them."""

CUES = {
    "email": "mail|contact|write to|reach|from:|to:",
    "ip": "ip|server|host|address|login|client",
    "card": "card|visa|master|credit|payment|account",
    "phone": "phone|tel|call|fax|mobile|contact",
}
COUNTER_CUES = r"version|token|isbn|order|[=#$§]\s*$"
DOMAINS = "com|org|net|edu|gov|io|info|biz|de|fr|es|it|nl|uk|eu|ch|at|pl|se|us|ca|au|in|jp|cn|br|mx"

_FEATURES = ("kind", "length", "separated", "left", "right", "cue")


def _spans(kind: str, pattern: str) -> Column:
    """Matches with their place and surroundings, as an array."""
    text = F.col("text")
    cut = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("between"))

    def place(c: Column) -> Column:
        n = F.size(c["found"])
        sizes = F.zip_with(c["found"], F.slice(c["between"], 1, n), lambda f, b: F.length(f) + F.length(b))
        ends = F.aggregate(sizes, F.array(F.lit(0)), lambda done, size: F.array_append(done, F.element_at(done, -1) + size))
        around = F.zip_with(F.slice(c["between"], 1, n), F.slice(c["between"], 2, n), lambda b, a: F.struct(F.right(b, F.lit(24)).alias("before"), F.left(a, F.lit(8)).alias("after")))
        return F.zip_with(
            F.zip_with(c["found"], F.slice(ends, 2, n), lambda f, e: F.struct(f.alias("text"), e.alias("end"))),
            around,
            lambda m, a: F.struct(F.lit(kind).alias("kind"), (m["end"] - F.length(m["text"])).alias("start"), m["end"].alias("end"), m["text"].alias("text"), a["before"].alias("before"), a["after"].alias("after")),
        )

    return F.get(F.transform(F.array(cut), lambda c: F.when(F.size(c["found"]) > 0, place(c))), F.lit(0))


def _passes() -> Column:
    """Whether a span passes its pattern's own check."""
    text, digits = F.col("text"), F.regexp_replace("text", "[^0-9]", "")
    n = F.length(digits)
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    digit = lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
    luhn = F.aggregate(F.sequence(F.lit(1), n), F.lit(0), lambda total, i: total + F.when(i % 2 == 1, digit(i)).otherwise(digit(i) * 2 - F.when(digit(i) > 4, 9).otherwise(0)))
    return (
        F.when(F.col("kind") == "email", True)
        .when(F.col("kind") == "ip", text.rlike(rf"^{part}(?:\.{part}){{3}}$"))
        .when(F.col("kind") == "card", F.when(n.between(13, 19), luhn % 10 == 0).otherwise(False))
        .otherwise(text.startswith("+") & n.between(9, 15))
    )


def _votes() -> dict[str, Column]:
    """The labelers: 1 for personal data, -1 against, 0 for no opinion."""
    kind, text = F.col("kind"), F.col("text")
    listed = (
        F.when(kind == "email", text.rlike(rf"(?i)\.(?:{DOMAINS})$"))
        .when(kind == "ip", text.rlike(r"^(?:[1-9]|[1-9][0-9]|1[0-9][0-9]|2[01][0-9]|22[0-3])\."))
        .when(kind == "card", text.rlike("^[3-6]") & F.length(F.regexp_replace("text", "[^0-9]", "")).between(13, 19))
        .otherwise(text.rlike(r"^(?:\+[1-9]|\([2-9])"))
    )
    cue = F.lit(False)
    for name, words in CUES.items():
        cue = cue | ((kind == name) & F.lower("before").rlike(words))
    return {
        "checked": F.when(F.col("passes"), 1).otherwise(-1),
        "listed": F.when(listed, 1).otherwise(-1),
        "cue": F.when(F.lower("before").rlike(COUNTER_CUES), -1).when(cue, 1).otherwise(0),
    }


def _side(text: Column) -> Column:
    return F.when(text == "", "edge").when(text.rlike(r"^\s"), "space").when(text.rlike(r"^[\p{L}0-9]"), "word").otherwise("sign")


def likelihoods(counts: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """How likely each combination of votes means personal data.

    ``counts`` has how often each combination occurs. Expectation maximisation
    for independent labelers, starting from their majority.
    """
    belief = {votes: 1 / (1 + math.exp(-2 * sum(votes))) for votes, _ in counts}
    total = sum(n for _, n in counts)
    for _ in range(rounds):
        mass = (sum(n * (1 - belief[v]) for v, n in counts), sum(n * belief[v] for v, n in counts))
        odds = {votes: math.log((mass[1] + 1) / (mass[0] + 1)) for votes, _ in counts} if total else {}
        for k in range(len(counts[0][0]) if counts else 0):
            for vote in (-1, 0, 1):
                seen = [sum(n * (belief[v] if y else 1 - belief[v]) for v, n in counts if v[k] == vote) for y in (0, 1)]
                ratio = math.log((seen[1] + 1) / (mass[1] + 3)) - math.log((seen[0] + 1) / (mass[0] + 3))
                for votes in odds:
                    odds[votes] += ratio * (votes[k] == vote)
        belief = {votes: 1 / (1 + math.exp(-max(-30.0, min(30.0, o)))) for votes, o in odds.items()}
    return belief


def span_weights(rows: list[Row], belief: dict[tuple[int, ...], float], rounds: int = 300) -> dict[tuple[str, str], float]:
    """Logistic weights of feature values, fitted to the likelihoods."""
    total = max(1, sum(r["n"] for r in rows))
    examples = [([(f, str(r[f])) for f in _FEATURES], belief[r["checked"], r["listed"], r["cue"]], r["n"] / total) for r in rows]
    weights = {value: 0.0 for values, _, _ in examples for value in values}
    for _ in range(rounds):
        slopes = {value: 0.001 * w for value, w in weights.items()}
        for values, target, share in examples:
            error = (1 / (1 + math.exp(-sum(weights[v] for v in values))) - target) * share
            for value in values:
                slopes[value] += error
        for value, slope in slopes.items():
            weights[value] -= 2 * slope
    return weights


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in each text.

    ``docs`` has ``doc_id`` and ``text``. Returns a row per row of ``docs``:
    ``doc_id`` and ``spans``, an array of ``kind`` (in the order of ``KINDS``),
    ``start`` and ``end`` (characters, end exclusive), ``passes`` (whether the
    span passed its pattern's own check) and ``chance`` (the classifier's).
    Null and empty texts have no spans; equal texts have equal ones. Rows
    without ``doc_id`` are treated like others. Further columns are left out.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))
    patterns = [*PATTERNS.items(), ("phone", LOCAL_PHONE)]
    none = F.array().cast("array<struct<kind:string,start:int,end:int,text:string,before:string,after:string>>")
    proposed = docs.select("doc_id", "version", F.explode(F.concat(*(F.coalesce(_spans(k, p), none) for k, p in patterns))).alias("s")).select("doc_id", "version", "s.*")
    voted = proposed.withColumn("passes", _passes()).withColumns(_votes())
    spans = stored(
        voted.select(
            "doc_id",
            "version",
            F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int").alias("place"),
            "kind",
            "start",
            "end",
            "passes",
            "checked",
            "listed",
            "cue",
            F.least(F.length("text"), F.lit(24)).alias("length"),
            F.col("text").rlike("[ ()-]").alias("separated"),
            _side(F.reverse("before")).alias("left"),
            _side(F.col("after")).alias("right"),
        )
    )
    rows = spans.groupBy("checked", "listed", *_FEATURES).agg(F.count("*").alias("n")).collect()  # as many rows as there are combinations
    votes: dict[tuple[int, ...], int] = {}
    for r in rows:
        key = r["checked"], r["listed"], r["cue"]
        votes[key] = votes.get(key, 0) + r["n"]
    weights = span_weights(rows, likelihoods(sorted(votes.items())))
    score = F.lit(0.0)
    for feature in _FEATURES:
        values = [F.lit(x) for (f, value), w in weights.items() if f == feature for x in (value, w)]
        if values:
            score = score + F.coalesce(F.element_at(F.create_map(*values), F.col(feature).cast("string")), F.lit(0.0))
    chance = 1 / (1 + F.exp(-score))
    kept = spans.withColumn("chance", chance).where("passes or chance >= 0.5")
    by_doc = kept.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set(F.struct("place", "start", "end", "kind", "passes", "chance"))).alias("spans"))
    by_doc = by_doc.select(F.col("doc_id").alias("of"), F.col("version").alias("at"), "spans")
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("at"))
    shown = F.transform(F.coalesce("spans", F.array()), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["passes"].alias("passes"), s["chance"].alias("chance")))
    return docs.select("doc_id", "version").join(by_doc, same, "left").select("doc_id", shown.alias("spans"))
