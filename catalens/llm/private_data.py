"""Find personal data by weak supervision: labelers vote, their reliabilities are estimated, a classifier decides.

Strict patterns give the base spans, which always stay. Looser patterns propose
further spans (written-out mail addresses, phone numbers without a country
code). On every span a pattern, a gazetteer, a context and an edge labeler vote
for, against or not at all. Expectation-maximisation over the counts of each
combination of votes estimates how reliable each labeler is, and its posteriors
train a logistic classifier over the span's features, which admits proposals.

Everything runs in DataFrame functions; only counts of vote combinations, a
bounded table, reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalens.llm.common import join_some
from catalens.session import materialize

KINDS = ("email", "ip", "card", "phone")

#: (kind, base, what a text must contain, pattern). Possessive forms and the look-behind keep long runs linear.
PATTERNS = (
    ("email", True, "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    ("ip", True, "[0-9][.][0-9]", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    ("card", True, "[0-9][ -]?[0-9]", r"[0-9](?:[\x20-]?[0-9])++"),
    ("phone", True, "[+][0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
    ("email", False, r"[\[(]at[\])]| at [A-Za-z0-9-]+ dot ", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:\[at\]|\(at\)|(?<= )at(?= )) ?[A-Za-z0-9-]++ ?(?:\[dot\]|\(dot\)|(?<= )dot(?= )) ?[A-Za-z]{2,}+"),
    ("phone", False, "[0-9]{3}[ .-][0-9]{4}", r"(?<![0-9+(.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"),
)

#: Per kind: what a genuine span looks like by common listings (mail domains, address ranges, issuer prefixes, area codes).
GAZETTEER = {
    "email": r"(?i)(com|org|net|edu|gov|info|io|de|fr|es|uk|eu|us|it|nl)$",
    "ip": r"^(?!0|127[.]|2[3-5][0-9][.])",
    "card": r"^(4|5[1-5]|2[2-7]|3[4-7]|6)",
    "phone": r"^([+][1-9]|[(]?[2-9])",
}
#: Per kind: words before a span that speak for it, and, for all kinds, words that speak against it.
CONTEXT = {
    "email": r"(?i)\b(e-?mail|mail|contact|write|courriel|correo)\b",
    "ip": r"(?i)\b(ip|server|host|address|login|from)\b",
    "card": r"(?i)\b(card|visa|credit|pay|carte|karte|tarjeta)\b",
    "phone": r"(?i)\b(phone|call|tel|fax|mobile|telefon|llame)\b",
}
AGAINST = r"(?i)\b(version|isbn|issn|order|invoice|chapter|section|part no)\b"
VOTES = ("pattern", "gazetteer", "context", "edges")
#: The classifier must be this sure to add a span.
SURE = 0.9


def _valid(kind: Column, hit: Column) -> Column:
    """Whether a match of a base pattern keeps its kind's numeric rules."""
    digits = F.regexp_replace(hit, "[^0-9]", "")
    part = lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "")
    small = F.forall(F.split(hit, "[.]"), lambda p: (F.length(part(p)) <= 3) & (part(p).cast("int") <= 255))
    return (
        F.when(kind == "ip", small)
        .when(kind == "card", F.length(digits).between(12, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _by_kind(table: dict[str, str], text: Column) -> Column:
    found = None
    for kind, pattern in table.items():
        found = (F if found is None else found).when(F.col("kind") == kind, text.rlike(pattern))
    return found


def _spans(docs: DataFrame) -> DataFrame:
    """Every match of every pattern with its place (code points) and the labelers' votes."""
    def matches(kind: str, base: bool, guard: str, pattern: str) -> Column:
        parts = F.transform(F.split("text", pattern, -1), lambda p: F.struct(
            F.length(p).alias("gap"), F.right(p, F.lit(30)).alias("before"), F.left(p, F.lit(1)).alias("after")))
        hits = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        return F.when(F.col("text").rlike(guard), F.struct(F.lit(kind).alias("kind"), F.lit(base).alias("base"), parts.alias("parts"), hits.alias("hits")))

    found = docs.select("doc_id", F.explode(F.array_compact(F.array(*[matches(*p) for p in PATTERNS]))).alias("m"))
    each = found.where("size(m.hits) > 0").select("doc_id", "m.kind", "m.base", F.posexplode(F.transform(
        F.col("m.parts"), lambda part, i: F.struct(part.alias("part"), F.get("m.hits", i).alias("hit"), F.get("m.parts", i + 1).alias("following")))).alias("at", "x"))
    in_text = Window.partitionBy("doc_id", "kind", "base").orderBy("at")
    past = F.sum(F.col("x.part.gap") + F.coalesce(F.length("x.hit"), F.lit(0))).over(in_text)
    placed = each.select("doc_id", "kind", "base", F.col("x.hit").alias("hit"), F.col("x.part.before").alias("before"), F.col("x.following.after").alias("after"), past.alias("end")).where("hit is not null")
    placed = placed.where(~F.col("base") | _valid(F.col("kind"), F.col("hit")))
    vote = lambda good, bad: F.when(bad, -1).when(good, 1).otherwise(0)
    inside = F.col("before").rlike("[A-Za-z0-9]$") | F.col("after").rlike("^[A-Za-z0-9]")
    return placed.select(
        "doc_id", "kind", "base", (F.col("end") - F.length("hit")).cast("long").alias("start"), F.col("end").cast("long"),
        F.when(F.col("base"), 1).otherwise(0).alias("pattern"),
        F.when(_by_kind(GAZETTEER, F.col("hit")), 1).otherwise(-1).alias("gazetteer"),
        vote(_by_kind(CONTEXT, F.col("before")), F.col("before").rlike(AGAINST)).alias("context"),
        F.when(inside, -1).otherwise(1).alias("edges"),
    )


def estimate(counts: Iterable[tuple[tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Expectation-maximisation over vote combinations: the probability that each combination marks a true span.

    Starts from the share of votes in favour; each round estimates how often
    every labeler votes so on true and on false spans, then the posteriors.
    """
    counts = dict(counts)
    true = {votes: (1 + sum(v > 0 for v in votes)) / (2 + sum(v != 0 for v in votes)) for votes in counts}
    for _ in range(rounds):
        mass = [1.0, 1.0]
        given: dict = {}
        for votes, n in counts.items():
            for y, share in enumerate((1 - true[votes], true[votes])):
                mass[y] += n * share
                for labeler, v in enumerate(votes):
                    given[labeler, v, y] = given.get((labeler, v, y), 0.0) + n * share
        for votes in counts:
            odds = math.log(mass[1] / mass[0]) + sum(
                math.log((given[k, v, 1] + 1) / (mass[1] + 3)) - math.log((given[k, v, 0] + 1) / (mass[0] + 3)) for k, v in enumerate(votes))
            true[votes] = 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))
    return true


def fit_classifier(examples: Iterable[tuple[tuple[float, ...], float, float]], steps: int = 300, rate: float = 0.5) -> list[float]:
    """Logistic regression on (features, soft label, weight); the first coefficient is the intercept."""
    examples = [((1.0, *x), y, w) for x, y, w in examples]
    total = sum(w for *_, w in examples) or 1.0
    beta = [0.0] * (len(examples[0][0]) if examples else 1)
    for _ in range(steps):
        slope = [0.0] * len(beta)
        for x, y, w in examples:
            p = 1 / (1 + math.exp(-max(-50.0, min(50.0, sum(a * b for a, b in zip(beta, x))))))
            for k, value in enumerate(x):
                slope[k] += w * (y - p) * value
        beta = [b + rate * s / total for b, s in zip(beta, slope)]
    return beta


def find_spans(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per span of personal data: doc_id, kind, start, end (code points, end exclusive), base."""
    spans = materialize(_spans(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))), "spans")
    tally = spans.groupBy("kind", *VOTES).count().collect()  # at most a few hundred combinations
    examples = []
    for kind in KINDS:
        own = {tuple(r[v] for v in VOTES): r["count"] for r in tally if r["kind"] == kind}
        examples += [((*map(float, votes), *(float(kind == k) for k in KINDS)), p, float(own[votes])) for votes, p in estimate(own.items()).items()]
    beta = fit_classifier(examples)
    if len(beta) == 1:
        return spans.select("doc_id", "kind", "start", "end", "base")
    features = [F.col(v).cast("double") for v in VOTES] + [(F.col("kind") == k).cast("double") for k in KINDS]
    odds = sum((F.lit(b) * x for b, x in zip(beta[1:], features)), F.lit(beta[0]))
    base = spans.where("base")
    proposed = spans.where(~F.col("base") & (odds >= math.log(SURE / (1 - SURE)))).select("doc_id", "kind", "start", "end", "base")
    taken = base.select("doc_id", F.col("start").alias("_start"), F.col("end").alias("_end"))
    free = proposed.join(taken, (proposed["doc_id"] == taken["doc_id"]) & (F.col("start") < F.col("_end")) & (F.col("_start") < F.col("end")), "left_anti")
    return base.select("doc_id", "kind", "start", "end", "base").unionByName(free)


def _per_document(spans: DataFrame) -> DataFrame:
    """doc_id and its spans in order of start, then of KINDS."""
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    return spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind", "base"))).alias("spans"))


def report(docs: DataFrame) -> DataFrame:
    """One row per document: n_email, n_ip, n_card, n_phone (base spans), base_sha256 and spans.

    ``spans`` joins ``kind:start:end`` of all spans by commas; base_sha256 is the
    digest of the same for the base spans alone. A null or empty text, or one
    without personal data, has no spans. ``doc_id`` is distinct; only it and
    the text are read.
    """
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    rows = docs.select("doc_id").join(_per_document(find_spans(docs)), "doc_id", "left").withColumn("spans", F.coalesce("spans", F.array()))
    base = F.filter("spans", lambda s: s["base"])
    number = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return rows.select("doc_id", *map(number, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, such as ``<EMAIL>``; other texts stay as they are.

    Spans that overlap are replaced as one, by the kind of the first. Texts
    without spans are not shuffled. ``docs`` may have any other columns.
    """
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    earlier = Window.partitionBy("doc_id").orderBy("start", rank, "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = find_spans(docs).withColumn("reached", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    apart = F.when(F.col("start") >= F.col("reached"), F.struct("start", "reached", "kind"))
    spans = materialize(reached.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(apart)).alias("_spans"), F.max("end").cast("int").alias("_end")), "spans-by-text")
    pieces = F.expr("""
        transform(_spans, s -> concat(
            substring(_row.text, cast(s.reached as int) + 1, cast(s.start - s.reached as int)), '<', upper(s.kind), '>'))""")
    hidden = F.concat(F.array_join(pieces, ""), F.expr("substring(_row.text, _end + 1)"))
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("_row"))
    text = F.when(F.col("_spans").isNull(), F.col("_row.text")).otherwise(hidden)
    return join_some(rows, spans, "doc_id", rows.count()).select(F.col("_row").withField("text", text).alias("_row")).select("_row.*")
