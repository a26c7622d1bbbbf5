"""Positions of regular-expression matches as column expressions.

Spark can list the matches of a pattern and can split a text by it, but it has no function
for all their positions. Both walk the text in the same way (leftmost, non-overlapping), so
the running length of pieces and matches gives each start and end, in code points.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Matches whose spans are collected before they join those of the text, as adding to an array
#: copies it: a text with very many matches then takes little more time for each.
BLOCK_MATCHES = 512

SPAN_TYPE = "array<struct<start:bigint,end:bigint,rank:int,kind:string>>"


@dataclass(frozen=True)
class SpanRule:
    """One kind of finding: a Java pattern and a test on the matched text.

    ``needs`` is a literal that every match contains; texts without it are not searched.
    ``version`` names the rule's revision, so results of an older one can be told apart.
    """

    kind: str
    pattern: str
    accept: Callable[[Column], Column] | None = None
    needs: str | None = None
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}/{self.version}"


def with_spans(df: DataFrame, text: str, rules: tuple[SpanRule, ...], name: str,
               unless: dict[str, Column] | None = None) -> DataFrame:
    """Add column ``name``: accepted matches of all ``rules`` in column ``text``.

    Spans stand in the order of the rules, then by place; null text has none. Matches that fail
    a rule's test are dropped without a second try inside them. ``unless`` maps a rule's key to
    a condition under which its search is skipped. The matches are columns of their own first,
    so every pattern reads a text once; only texts with matches are read again to place them.
    """
    found = {}
    for i, rule in enumerate(rules):
        matches = F.regexp_extract_all(F.col(text), F.lit(rule.pattern), F.lit(0))
        wanted = F.lit(True) if rule.needs is None else F.contains(F.col(text), F.lit(rule.needs))
        if unless and rule.key in unless:
            wanted = ~unless[rule.key] & wanted
        found[f"_matches{i}"] = F.when(wanted, matches)
    spans = [_placed(F.col(text), F.col(f"_matches{i}"), rule, i) for i, rule in enumerate(rules)]
    return df.withColumns(found).withColumn(name, reduce(F.concat, spans)).drop(*found)


def _placed(text: Column, matches: Column, rule: SpanRule, rank: int) -> Column:
    """Spans of the accepted ``matches``; ``rank`` orders kinds that start at the same place."""
    pieces = F.split(text, rule.pattern, -1)
    none = F.array().cast(SPAN_TYPE)

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + F.length(item["piece"])
        end = start + F.length(item["match"])
        span = F.array(F.struct(start.alias("start"), end.alias("end"),
                                F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind")))
        accepted = F.lit(True) if rule.accept is None else rule.accept(item["match"])
        spans = F.when(accepted, F.concat(state["spans"], span.cast(SPAN_TYPE)))
        return F.struct(end.alias("at"), spans.otherwise(state["spans"]).alias("spans"))

    def walk(pairs: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / BLOCK_MATCHES).cast("int")),
                             lambda i: F.slice(pairs, i * BLOCK_MATCHES + 1, F.lit(BLOCK_MATCHES)))
        begin = lambda at: F.struct(at.alias("at"), none.alias("spans"))
        return F.aggregate(blocks, begin(F.lit(0).cast("bigint")), lambda state, block: F.aggregate(
            block, begin(state["at"]), step, lambda inner: F.struct(
                inner["at"].alias("at"), F.concat(state["spans"], inner["spans"]).alias("spans"))),
            lambda state: state["spans"])

    # The piece after the last match has no match beside it and ends the walk.
    pairs = F.arrays_zip(F.slice(pieces, F.lit(1), F.size(matches)).alias("piece"),
                         matches.alias("match"))
    # Within the transform the pairs are computed once, not for every block.
    return F.when(F.size(matches) > 0, F.flatten(F.transform(F.array(pairs), walk))).otherwise(none)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order; empty text for none."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of ``kind``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
