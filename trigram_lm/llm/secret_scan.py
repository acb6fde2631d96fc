"""Secrets in documents, found through an inverted index of trigrams.

Each rule's regular expression says which three-letter strings any match must contain,
as a Boolean query. Posting rows (trigram, text) answer it: a text is a candidate when it
has a posting for every trigram of one alternative of each clause. Only candidates are
searched with the expression itself. A rule without such trigrams searches every text.

Everything here runs as DataFrame expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trigram_lm.sources.stages import materialize
from trigram_lm.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``group`` has fewer than ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


ASSIGN = Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6)
ACCESS = Rule("access", r"AKIA[A-Z0-9]{16,}")
HEX = Rule("hex", r"[0-9a-f]{24,}")
RULES = [
    ASSIGN,
    ACCESS,
    HEX,
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}"),
    Rule("private-key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"sk_live_[A-Za-z0-9]{16,}"),
]
BASE = [ASSIGN, ACCESS, HEX]
MASK = "[secret]"
SPANS = "array<struct<start:int,kind:string,end:int>>"
_MOST_STRINGS = 64

Clause = frozenset[frozenset[str]]  # alternatives, each a set of trigrams needed together


def trigram_query(pattern: str) -> list[Clause]:
    """Clauses that hold for every lower-cased text in which ``pattern`` matches.

    The strings an expression can produce are followed for as long as they are few; where
    they stop being few, those so far become a clause. An empty list means no trigram is
    mandatory.
    """
    clauses: list[Clause] = []

    def close(strings: set[str]) -> set[str]:
        options = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
        if all(options):
            clauses.append(frozenset(o for o in options if not any(other < o for other in options)))
        return {""}

    def follow(items, strings: set[str]) -> set[str]:
        for kind, value in items:
            kind = str(kind)
            options: set[str] | None = None
            if kind == "LITERAL":
                options = {chr(value).lower()}
            elif kind == "SUBPATTERN":
                strings = follow(value[3], strings)
                continue
            elif kind == "BRANCH":
                options = exact([("SUBPATTERN", (None, 0, 0, branch)) for branch in value[1]])
            elif kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
                options = {chr(v).lower() for _, v in value}
            elif kind == "MAX_REPEAT" and value[1] == 1:
                inner = exact([("SUBPATTERN", (None, 0, 0, value[2]))])
                options = inner and inner | ({""} if value[0] == 0 else set())
            if options is None or len(strings) * len(options) > _MOST_STRINGS:
                strings = close(strings)
            else:
                strings = {a + b for a, b in product(strings, options)}
        return strings

    def exact(branches) -> set[str] | None:
        """All strings that the branches produce, or None if they can't be listed."""
        held, found = len(clauses), set()
        for branch in branches:
            marked = follow([branch], {"\0"})
            if len(clauses) > held or not all(s.startswith("\0") for s in marked):
                del clauses[held:]
                return None
            found |= {s[1:] for s in marked}
        return found

    close(follow(re._parser.parse(pattern), {""}))
    return clauses


def trigram_postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """Distinct ``trigram, text_key`` for the given trigrams in ``texts`` (``text_key, text``), in any case."""
    lowered = F.lower("text")
    found = F.array_compact(F.array(*[F.when(F.contains(lowered, F.lit(t)), F.lit(t)) for t in trigrams]))
    return texts.select("text_key", F.explode(found).alias("trigram")).distinct()


def candidates(postings: DataFrame, rules: list[Rule]) -> DataFrame:
    """``text_key, kinds``: the rules whose trigram query each text satisfies."""
    spark = postings.sparkSession
    needs = [
        (rule.kind, clause_no, option_no, len(option), trigram)
        for rule in rules
        for clause_no, clause in enumerate(trigram_query(rule.pattern))
        for option_no, option in enumerate(sorted(clause, key=sorted))
        for trigram in sorted(option)
    ]
    clauses = [(rule.kind, len(trigram_query(rule.pattern))) for rule in rules]
    # Both tables hold a few rows per rule.
    queries = F.broadcast(spark.createDataFrame(needs, "kind string, clause int, option int, size long, trigram string"))
    wanted = F.broadcast(spark.createDataFrame(clauses, "kind string, clauses long"))
    met = postings.join(queries, "trigram").groupBy("text_key", "kind", "clause", "option", "size").count().filter("count = size")
    whole = met.groupBy("text_key", "kind").agg(F.count_distinct("clause").alias("met")).join(wanted, "kind").filter("met = clauses")
    return whole.groupBy("text_key").agg(F.collect_set("kind").alias("kinds"))


def _spans(rule: Rule, text: str, matches: str) -> Column:
    """Spans of ``matches`` (all strings the rule matched) in ``text``, in code points, end exclusive."""
    between = F.transform(F.split(text, rule.pattern, -1), lambda s: F.length(s))
    own = F.transform(matches, lambda s: F.length(s))
    values = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), lambda s: F.length(s))
    total = lambda lengths, n: F.aggregate(F.slice(lengths, 1, n), F.lit(0), lambda a, b: a + b)
    placed = F.transform(
        F.arrays_zip(own.alias("own"), values.alias("value")),
        lambda m, i: F.struct(
            (total(between, i + 1) + total(own, i)).alias("start"),
            (total(between, i + 1) + total(own, i + 1)).alias("end"),
            F.lit(rule.kind).alias("kind"),
            m["value"].alias("value"),
        ),
    )
    return F.transform(
        F.filter(placed, lambda s: s["value"] >= rule.least), lambda s: F.struct(s["start"], s["kind"], s["end"])
    )


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Adds ``secrets``, an array of (start, kind, end), to every row of ``docs``.

    Spans are in code points with the end excluded, ordered by start, then by the rules'
    order; those of one kind don't overlap, those of different kinds may. A null text has
    none. Repeated rows each keep their spans. Columns of ``docs`` other than ``text`` pass
    through unread, whatever their names, except names that start with ``__``.
    """
    keyed = docs.withColumn("__key", F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns if c in ("doc_id", "text")]))
    trigrams = sorted({t for rule in rules for clause in trigram_query(rule.pattern) for option in clause for t in option})
    postings = trigram_postings(keyed.select(F.col("__key").alias("text_key"), "text"), trigrams)
    # Saved, so that the join below is planned from the candidates' true size.
    found = materialize(candidates(postings, rules), "secret-candidates").select(F.col("text_key").alias("__text"), F.col("kinds").alias("__kinds"))
    rows = keyed.join(found, F.col("__key") == F.col("__text"), "left").drop("__text")
    for i, rule in enumerate(rules):
        matches = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
        if trigram_query(rule.pattern):
            matches = F.when(F.array_contains("__kinds", rule.kind), matches)
        rows = rows.withColumn(f"__m{i}", matches)
    none = F.array().cast(SPANS)
    spans = [F.when(F.size(f"__m{i}") > 0, _spans(rule, "text", f"__m{i}")).otherwise(none) for i, rule in enumerate(rules)]
    order = F.create_map(*[F.lit(x) for i, rule in enumerate(rules) for x in (rule.kind, i)])
    ranked = F.transform(F.flatten(F.array(*spans)), lambda s: F.struct(s["start"], order[s["kind"]].alias("rank"), s["kind"], s["end"]))
    secrets = F.transform(F.array_sort(ranked), lambda s: F.struct(s["start"], s["kind"], s["end"]))
    return rows.withColumn("secrets", secrets).select(*[F.col(f"`{c}`") for c in docs.columns], "secrets")


def mask_secrets(found: DataFrame, mask: str = MASK) -> DataFrame:
    """Replaces the ``secrets`` of :func:`find_secrets` in ``text`` and drops that column.

    Overlapping spans become one mask. Texts without secrets stay as they are.
    """
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    # Overlaps are cut off first: each span begins where those before it have ended.
    masked = F.aggregate(
        "secrets",
        begin,
        lambda done, s: F.when(
            s["start"] >= done["at"],
            F.struct(
                s["end"].alias("at"),
                F.concat(done["out"], F.substring(F.col("text"), done["at"] + 1, s["start"] - done["at"]), F.lit(mask)).alias("out"),
            ),
        ).otherwise(F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["out"].alias("out"))),
        lambda done: F.concat(done["out"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))),
    )
    return found.withColumn("text", F.when(F.size("secrets") > 0, masked).otherwise(F.col("text"))).drop("secrets")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the ``documents`` table: counts of the base kinds, a digest of their spans, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs).drop("text")
    kinds = [rule.kind for rule in BASE]
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"].isin(kinds))), 256).alias("base_sha256"),
        joined("secrets").alias("spans"),
    )
