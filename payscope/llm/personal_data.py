"""Finding personal data with gradient-boosted candidates, in DataFrame expressions only.

Well-formed e-mail addresses, IP addresses, card numbers and phone numbers
are found by fixed rules.  High-recall patterns propose further spans, which
may overlap: long mixed codes (keys, tokens) and grouped numbers.  Boosted
trees judge them by yes/no features of format and context.  They learn from
the corpus itself: a candidate counts as confirmed if a fixed rule accepts it
or a credential or contact word introduces it.  A probability threshold,
calibrated on documents left out of the training, selects the spans to add.

Candidates have a dozen yes/no features, so Spark reduces them to counts per
feature combination (a few thousand rows at most), and the trees are grown on
those counts.

Nulls and ties: null and empty texts have no spans; repeated rows are judged
alike; without confirmed candidates nothing is added; an empty table gives an
empty result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.staging import staged

# Possessive quantifiers and look-behinds keep the search linear on long runs; \G is the end of the match before.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
CODE = r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{16,}+"
NUMBER = r"(?<![0-9])[0-9](?:[ ().-]{0,2}[0-9]){8,30}+(?![0-9])"
CUE = r"(?i)(?:token|secret|passw|api.?key|access.?key|tel|phone|fon|mobil|card|iban|account|ssn)[^A-Za-z]{0,6}$"
CONTEXT = 24

#: Format and context features of a candidate, each a condition on its text ``v`` and the text before it ``b``.
FEATURES = (
    "length(v) >= 20", "length(v) >= 32", "length(v) >= 48",
    "v rlike '[0-9]'", "v rlike '[A-Za-z]'", "v rlike '^[0-9a-f]+$'", "v rlike '[A-Z]'", "v rlike '[ ().-]'",
    "length(regexp_replace(v, '[^0-9]', '')) >= 16", "length(regexp_replace(v, '[^0-9]', '')) <= 11",
    "b rlike '[\"=:]\\\\s*$' or b rlike '[\"=:] ?[\"]$'", "b rlike '[+(]$'",
)
ROUNDS = 30
DEPTH = 2
RATE = 0.3
PRECISION = 0.9


def spans(text: Column, pattern: str) -> Column:
    """Matches of a pattern as ``(s, e, v, b)``: start, end (code points), text, and the text before it."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["v"])
        found = F.struct(start.alias("s"), end.alias("e"), pair["v"].alias("v"),
                         F.right(pair["gap"], F.lit(CONTEXT)).alias("b"))
        return F.struct(end.alias("at"), F.array_append(state["found"], found).alias("found"))

    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(matches)).alias("gap"), matches.alias("v"))
    start = F.expr("named_struct('at', 0, 'found', cast(array() as array<struct<s:int,e:int,v:string,b:string>>))")
    return F.when(F.size(matches) > 0, F.aggregate(pairs, start, add, lambda state: state["found"])) \
        .otherwise(F.expr("cast(array() as array<struct<s:int,e:int,v:string,b:string>>)"))


def base_spans(text: Column) -> dict[str, Column]:
    """Well-formed spans per kind, in the order in which kinds are reported."""
    def digits(v: Column) -> Column:
        return F.regexp_replace(v, "[^0-9]", "")

    return {
        "email": spans(text, EMAIL),
        "ip": F.filter(spans(text, IP), lambda m: m["v"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        "card": F.filter(spans(text, CARD), lambda m: F.call_function("luhn_check", digits(m["v"]))),
        "phone": F.filter(spans(text, PHONE), lambda m: F.length(digits(m["v"])).between(8, 15)),
    }


def find_spans(docs: DataFrame) -> DataFrame:
    """Per document its base spans and its candidates with features, written out once."""
    text = F.coalesce("text", F.lit(""))
    based = docs.select("doc_id", text.alias("text")).select("doc_id", "text", *[
        F.transform(column, lambda m: F.struct(m["s"].alias("s"), m["e"].alias("e"))).alias(kind)
        for kind, column in base_spans(F.col("text")).items()])
    known = F.concat("email", "ip", "card", "phone")
    bits = " + ".join(f"if(coalesce({f}, false), {1 << i}, 0)" for i, f in enumerate(FEATURES))

    def candidates(pattern: str, kind: str, wanted) -> Column:
        return F.transform(F.filter(spans(F.col("text"), pattern), wanted), lambda m: F.struct(
            F.lit(kind).alias("kind"), m["s"].alias("s"), m["e"].alias("e"), m["v"].alias("v"), m["b"].alias("b"),
            F.exists("known", lambda k: (k["s"] < m["e"]) & (m["s"] < k["e"])).alias("taken")))

    proposed = based.withColumn("known", known).select(
        "doc_id", "email", "ip", "card", "phone", F.concat(
            candidates(CODE, "code", lambda m: m["v"].rlike("[0-9]") & m["v"].rlike("[A-Za-z]")),
            candidates(NUMBER, "number", lambda m: F.length(m["v"]) > 0)).alias("found"))
    judged = F.expr(f"transform(found, m -> named_struct('kind', m.kind, 's', m.s, 'e', m.e, 'taken', m.taken, "
                    f"'sure', m.taken or m.b rlike '{CUE.replace(chr(92), chr(92) * 2)}', 'bits', "
                    + _on_match(bits) + "))")
    return staged(proposed.select("doc_id", "email", "ip", "card", "phone", judged.alias("found")), "spans")


def _on_match(expression: str) -> str:
    """The feature expression with ``v`` and ``b`` read from the match ``m``."""
    return reduce(lambda e, c: e.replace(f"({c}", f"(m.{c}").replace(f"{c} rlike", f"m.{c} rlike"), "vb", expression) \
        .replace("m.m.", "m.")


class BoostedTrees:
    """Small regression trees on yes/no features, summed into a log-odds."""

    def __init__(self, counts: Sequence[tuple[int, float, float]]):
        """Grow from ``(bits, rows, positives)`` per feature combination."""
        total, good = sum(n for _, n, _ in counts), sum(p for _, _, p in counts)
        self.base = math.log((good + 0.5) / (total - good + 0.5))
        self.trees: list = []
        scores = [self.base] * len(counts)
        for _ in range(ROUNDS):
            chance = [1 / (1 + math.exp(-s)) for s in scores]
            slopes = [(bits, p - n * c, n * c * (1 - c)) for (bits, n, p), c in zip(counts, chance)]
            tree = self._grow(slopes, DEPTH)
            self.trees.append(tree)
            scores = [s + self.value(tree, bits) for s, (bits, _, _) in zip(scores, counts)]

    def _grow(self, rows: list, depth: int):
        def gain(part: list) -> float:
            return sum(g for _, g, _ in part) ** 2 / (sum(h for _, _, h in part) + 1)

        best, split = gain(rows) + 1e-6, None
        for i in range(len(FEATURES)) if depth else ():
            yes, no = [r for r in rows if r[0] >> i & 1], [r for r in rows if not r[0] >> i & 1]
            if yes and no and gain(yes) + gain(no) > best:
                best, split = gain(yes) + gain(no), (i, yes, no)
        if split is None:
            return RATE * sum(g for _, g, _ in rows) / (sum(h for _, _, h in rows) + 1)
        i, yes, no = split
        return i, self._grow(yes, depth - 1), self._grow(no, depth - 1)

    def value(self, tree, bits: int) -> float:
        while isinstance(tree, tuple):
            tree = tree[1] if bits >> tree[0] & 1 else tree[2]
        return tree

    def score(self, bits: int) -> float:
        return self.base + sum(self.value(tree, bits) for tree in self.trees)

    def column(self, bits: Column) -> Column:
        """The same log-odds as an expression over a feature column."""
        def branch(tree) -> Column:
            if not isinstance(tree, tuple):
                return F.lit(float(tree))
            return F.when(bits.bitwiseAND(F.lit(1 << tree[0])) != 0, branch(tree[1])).otherwise(branch(tree[2]))

        return reduce(lambda a, b: a + b, map(branch, self.trees), F.lit(self.base))


def fit_trees(found: DataFrame) -> tuple[BoostedTrees, float] | None:
    """Trees and the log-odds threshold at which calibration rows reach ``PRECISION``; None without any."""
    counted = (found.select((F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("held"), F.inline("found"))
               .groupBy("held", "bits").agg(F.count("*").alias("n"), F.count_if("sure").alias("p")).collect())
    fit = sorted((r.bits, r.n, r.p) for r in counted if not r.held)
    if not any(p for _, _, p in fit):
        return None
    trees = BoostedTrees(fit)
    held = sorted(((trees.score(r.bits), r.n, r.p) for r in counted if r.held), reverse=True)
    rows = good = 0
    threshold = math.inf
    for score, n, p in held:
        rows, good = rows + n, good + p
        if good >= PRECISION * rows:
            threshold = score
    return trees, threshold - 1e-9


def personal_data(docs: DataFrame) -> DataFrame:
    """Per document: counts of well-formed spans, their digest, and all spans with those the trees add."""
    found = find_spans(docs)
    model = fit_trees(found)
    added = F.filter("found", lambda m: F.lit(False))
    if model:
        trees, threshold = model
        added = F.filter("found", lambda m: ~m["taken"] & (trees.column(m["bits"]) >= threshold))

    def listed(column: Column | str, kind) -> Column:
        return F.transform(column, lambda m: F.concat_ws(":", kind(m), m["s"].cast("string"), m["e"].cast("string")))

    kinds = ("email", "ip", "card", "phone")
    base = F.concat(*[listed(k, lambda m, k=k: F.lit(k)) for k in kinds])
    more = listed(F.array_sort(F.transform(added, lambda m: F.struct(m["kind"].alias("k"), m["s"].alias("s"),
                                                                    m["e"].alias("e")))), lambda m: m["k"])
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in kinds],
                        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
                        F.array_join(F.concat(base, more), ",").alias("spans"))


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Spans of personal data in every document of the ``documents`` table."""
    return personal_data(spark.read.parquet(f"{tables}/documents.parquet"))
