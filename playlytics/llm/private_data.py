"""Personal data: labelers vote on candidate spans and a trained classifier decides.

Patterns propose candidates. On each one three labelers vote for or against or abstain: its
shape, a gazetteer (top-level domains, calling codes, card issuers) and the words before it.
No candidate is labelled by hand: expectation-maximisation over the counts of vote patterns
estimates how reliable each labeler is, and with it how likely each pattern is personal data.
Those likelihoods are the soft labels of a logistic classifier over the votes and the
candidate's form. Strict matches (valid addresses, card numbers and international phone
numbers) are always reported; the classifier decides on the looser candidates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.llm.spans import SPAN_TYPE, SpanRule, with_spans
from playlytics.llm.storage import materialize


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    return F.length(_digits(match)).between(13, 19) & F.call_function("luhn_check", _digits(match))


_BYTE = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
# A match can only begin where its first run of characters begins or where the last match
# ended; saying so keeps the search linear in runs of any length.
EMAIL = SpanRule("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
                 needs="@")
IP = SpanRule("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
              accept=lambda m: F.rlike(m, F.lit(rf"^{_BYTE}(\.{_BYTE}){{3}}$")))
CARD = SpanRule("card", r"[0-9](?:[\x20-]?[0-9])++", accept=_is_card)
PHONE = SpanRule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", needs="+",
                 accept=lambda m: F.length(_digits(m)).between(9, 15))
LOCAL_PHONE = SpanRule("local_phone", r"(?<![0-9+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.\x20-])[0-9]{3}[.\x20-][0-9]{4}(?![0-9.-])")
SPELLED_EMAIL = SpanRule("spelled_email", r"\b[A-Za-z0-9._-]{1,64}\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]{1,64}"
                         r"(?:\x20?[\[(]dot[\])]\x20?[A-Za-z0-9-]{1,64}){1,4}", needs="at")

STRICT_RULES = (EMAIL, IP, CARD, PHONE)
LOOSE_RULES = (LOCAL_PHONE, SPELLED_EMAIL)
RULES = (*STRICT_RULES, *LOOSE_RULES)

#: Common top-level domains; leading digits of calling codes; leading digits of card issuers.
_DOMAINS = r"(?i)(com|org|net|edu|gov|io|info|biz|de|fr|es|uk|us|eu|it|nl|ch|at|be|ca|au|jp|cn|in|br|mx)$"
_CALLING = r"^(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
_ISSUERS = r"^(4|5[1-5]|2[2-7]|3[47]|6011|65|35)"
_CONTEXT = (r"(?i)(e-?mail|mail|contact|write to|phone|tel|call|fax|mobile|reach|card|visa|account"
            r"|ip|host|server|address|telefon|kontakt|correo|courriel)\W{0,4}(is|at|no\.?|number)?\W{0,4}$")
#: Characters before a candidate that the context labeler reads.
CONTEXT_CHARS = 32

LABELERS = ("shape", "gazetteer", "context")
_VOTED = "array<struct<span:" + SPAN_TYPE[6:-1] + ",votes:array<int>,form:int>>"


def _votes(text: Column, span: Column) -> Column:
    """Votes of 1 (personal), -1 (not) or 0 (abstains), in the order of ``LABELERS``."""
    match = F.substr(text, span["start"].cast("int") + 1, (span["end"] - span["start"]).cast("int"))
    before_at = F.greatest(F.lit(0), span["start"].cast("int") - CONTEXT_CHARS)
    before = F.substr(text, before_at + 1, span["start"].cast("int") - before_at)
    kind, digits = span["kind"], _digits(match)
    # One digit again and again, or zeros alone, is a placeholder whatever its format.
    shape = F.when(F.rlike(digits, F.lit(r"^(.)\1{6,}$")), -1).when(kind == "local_phone", 0).otherwise(1)
    known = (F.when(kind.isin("email", "spelled_email"), F.rlike(F.regexp_replace(match, r"[\])]", ""), F.lit(_DOMAINS)))
             .when(kind == "ip", ~F.rlike(match, F.lit(r"^(0|127|255)\.")))
             .when(kind == "card", F.rlike(digits, F.lit(_ISSUERS)))
             .when(kind == "phone", F.rlike(digits, F.lit(_CALLING)))
             .otherwise(~F.rlike(digits, F.lit("^[01]"))))
    context = F.when(F.rlike(before, F.lit(_CONTEXT)), 1).otherwise(0)
    return F.array(shape.cast("int"), F.when(known, 1).otherwise(-1).cast("int"), context.cast("int"))


def label_reliability(patterns: dict[tuple[int, ...], float], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """How likely each vote pattern is personal data, by expectation-maximisation.

    ``patterns`` maps votes to how many candidates cast them: at most three to the power of
    the labelers. Each labeler has one distribution of votes for personal data and one for the
    rest; both start from majority votes and are smoothed by one vote of each sort.
    """
    likely = {p: 0.5 + 0.4 * (sum(p) > 0) - 0.4 * (sum(p) < 0) for p in patterns}
    total = sum(patterns.values())
    for _ in range(rounds):
        share = {1: 1.0, 0: 1.0}
        votes = {(side, i, v): 1.0 for side in (1, 0) for i in range(len(LABELERS)) for v in (-1, 0, 1)}
        for pattern, n in patterns.items():
            for side, weight in ((1, likely[pattern] * n), (0, (1 - likely[pattern]) * n)):
                share[side] += weight
                for i, v in enumerate(pattern):
                    votes[side, i, v] += weight
        for pattern in patterns:
            odds = [share[side] / (total + 2) for side in (1, 0)]
            for i, v in enumerate(pattern):
                for k, side in enumerate((1, 0)):
                    odds[k] *= votes[side, i, v] / sum(votes[side, i, x] for x in (-1, 0, 1))
            likely[pattern] = odds[0] / sum(odds)
    return likely


def _classifier(voted: DataFrame) -> tuple[float, list[float]]:
    """Intercept and weights over the votes and the form, fitted to the soft labels."""
    cast = voted.select(F.explode("candidates").alias("c")).groupBy("c.votes", "c.form").count().collect()
    if not cast:
        return 0.0, [1.0] * (len(LABELERS) + 1)
    patterns: dict[tuple[int, ...], float] = {}
    for row in cast:
        patterns[tuple(row["votes"])] = patterns.get(tuple(row["votes"]), 0.0) + row["count"]
    likely = label_reliability(patterns)
    rows = [F.struct(F.array(*[F.lit(float(v)) for v in (*row["votes"], row["form"])]).alias("x"),
                     F.lit(label).alias("label"), F.lit(float(weight * row["count"])).alias("weight"))
            for row in cast for label, weight in ((1.0, likely[tuple(row["votes"])]),
                                                  (0.0, 1 - likely[tuple(row["votes"])]))]
    examples = voted.sparkSession.range(1).select(F.inline(F.array(*rows)))
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=50).fit(
        examples.select(array_to_vector("x").alias("features"), "label", "weight"))
    return float(model.intercept), [float(w) for w in model.coefficients]


def _is_strict(span: Column) -> Column:
    return span["rank"] < len(STRICT_RULES)


def find_private(docs: DataFrame, text: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """Add ``spans`` to every row of ``docs`` (doc_id and a text column): its personal data.

    Returns doc_id, strict (the strict matches alone) and spans (with the accepted looser
    candidates), both ordered by kind and start, positions in code points. Null text counts as
    empty; repeated rows stay repeated; an empty table gives an empty result. Columns named in
    ``carry`` come back in a struct ``carried``.
    """
    kept = ["doc_id", *(["carried"] if carry else [])]
    found = docs.select("doc_id", F.coalesce(F.col(text), F.lit("")).alias("text"),
                        *([F.struct(*carry).alias("carried")] if carry else []))
    found = with_spans(found, "text", RULES, "found").select(
        *kept, "text", F.filter("found", _is_strict).alias("strict"),
        F.filter("found", lambda s: ~_is_strict(s)).alias("loose"))
    free = F.filter("loose", lambda c: ~F.exists(
        "strict", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])))
    voted = found.select(*kept, "strict", F.transform(F.concat("strict", free), lambda s: F.struct(
        s.alias("span"), _votes(F.col("text"), s).alias("votes"),
        _is_strict(s).cast("int").alias("form"))).cast(_VOTED).alias("candidates"))
    voted = materialize(voted, "private-candidates")

    intercept, weights = _classifier(voted)

    def accepted(c: Column) -> Column:
        values = [*[F.element_at(c["votes"], i + 1) for i in range(len(LABELERS))], c["form"]]
        margin = reduce(lambda a, b: a + b, [v * F.lit(w) for v, w in zip(values, weights)], F.lit(intercept))
        return _is_strict(c["span"]) | (margin >= 0)

    by_kind = lambda spans: F.array_sort(spans, lambda a, b: F.when(
        a["rank"] != b["rank"], a["rank"] - b["rank"]).otherwise(F.signum(a["start"] - b["start"]).cast("int")))
    return voted.select(*kept, by_kind(F.col("strict")).alias("strict"),
                        by_kind(F.filter("candidates", accepted)["span"]).alias("spans"))


def mask_spans(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans merge."""
    ordered = F.array_sort(spans)
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, s: Column) -> Column:
        kept = F.substr(text, (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        parts = F.concat(state["parts"], F.array(kept, F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))))
        return F.when(s["start"] >= state["at"], F.struct(s["end"].alias("at"), parts.alias("parts"))).otherwise(
            F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["parts"].alias("parts")))

    rest = lambda state: F.concat(F.array_join(state["parts"], ""), F.substr(text, (state["at"] + 1).cast("int")))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, step, rest)).otherwise(text)
