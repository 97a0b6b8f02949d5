"""Secrets in texts, found with regular expressions behind a trigram index.

Every text that a rule matches must contain certain three-letter strings. They
follow from the rule's expression; an index from such trigrams to texts gives
the candidates, and only those are scanned with the expression. A rule without
mandatory trigrams scans all texts. Only DataFrame functions touch the texts.
"""

from __future__ import annotations

import re._constants as op
import re._parser as parser
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
"""Assigned credentials, cloud access keys and long hexadecimal strings."""
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("url_login", r"[a-z]{2,12}://[^\s/:@]{1,64}:[^\s/:@]{3,64}@"),
)
"""Key files, signed web tokens and logins inside addresses."""

# A query is None (any text), a trigram, or ("and" | "or", queries).
Query = None | str | tuple[str, list]


def _joined(kind: str, parts: list[Query]) -> Query:
    if kind == "or" and any(p is None for p in parts):
        return None
    parts = [p for i, p in enumerate(parts) if p is not None and p not in parts[:i]]
    return parts[0] if len(parts) == 1 else (kind, parts) if parts else None


def _query(nodes) -> Query:
    """Trigrams that every match of a parsed expression contains, in lower case."""
    found: list[Query] = []
    run = ""
    for kind, value in [*nodes, (None, None)]:
        if kind is op.LITERAL:
            run += chr(value).lower()
            continue
        found += [run[i : i + 3] for i in range(len(run) - 2)]
        run = ""
        if kind is op.SUBPATTERN:
            found.append(_query(value[-1]))
        elif kind is op.BRANCH:
            # The parser moves a common beginning out of the alternatives; it belongs to each of them here.
            found.append(_joined("or", [_query(branch) for branch in value[1]]))
        elif kind is op.MAX_REPEAT and value[0] > 0:
            found.append(_query(value[2]))
    return _joined("and", found)


def trigram_query(pattern: str) -> Query:
    """The Boolean trigram query of a regular expression; None if any text might match."""
    return _query(parser.parse(pattern))


def _trigrams(query: Query) -> set[str]:
    if isinstance(query, tuple):
        return set().union(*map(_trigrams, query[1]))
    return {query} if query else set()


def _answers(query: Query, held: Column) -> Column:
    """Whether a set of trigrams satisfies a query."""
    if isinstance(query, str):
        return F.array_contains(held, query)
    parts = [_answers(q, held) for q in query[1]]
    return reduce((lambda a, b: a & b) if query[0] == "and" else (lambda a, b: a | b), parts)


def _spans(text: Column, rule: Rule) -> Column:
    """Matches of a rule from left to right as (start, end, kind), counted in characters, end exclusive.

    Splitting at the matches gives the text between them; starts are sums of lengths.
    """
    pattern = F.lit(rule.pattern)
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    matches = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    values = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int, kind: string, size: int>>").alias("out"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["between"]
        end = start + x["matches"]
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(F.struct(start.alias("start"), end.alias("end"), F.lit(rule.kind).alias("kind"), x["values"].alias("size")))).alias("out"))

    rows = F.arrays_zip(F.slice(between, 1, F.size(matches)).alias("between"), matches.alias("matches"), values.alias("values"))
    return F.filter(F.aggregate(rows, empty, step, lambda s: s["out"]), lambda s: s["size"] >= rule.least)


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, text_column: str = "text") -> DataFrame:
    """Add ``secrets``: all matches of a text as an array of (start, end, kind), by start and then rule order.

    Every input row stays, with its other columns. A null or empty text has no
    matches. Equal texts share one entry of the index.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    wanted = sorted(set().union(*map(_trigrams, queries.values())))
    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = documents.withColumn("__key", F.xxhash64(text))
    lower = F.lower(text)
    postings = keyed.select("__key", F.explode(F.array_compact(F.array(*[F.when(F.contains(lower, F.lit(t)), F.lit(t)) for t in wanted]))).alias("trigram"))
    indexed = {kind: q for kind, q in queries.items() if q is not None}
    held = postings.groupBy("__key").agg(F.collect_set("trigram").alias("held"))
    matching = F.array_compact(F.array(*[F.when(_answers(q, F.col("held")), F.lit(kind)) for kind, q in indexed.items()]))
    candidates = held.select("__key", matching.alias("__rules")).filter(F.size("__rules") > 0)
    joined = keyed.join(candidates, "__key", "left")
    none = F.array().cast("array<struct<start: int, end: int, kind: string, size: int>>")
    found = []
    for rule in rules:
        scan = text.rlike(rule.pattern) if queries[rule.kind] is None else F.array_contains("__rules", rule.kind)
        found.append(F.when(scan, _spans(text, rule)).otherwise(none))
    order = F.create_map(*[x for i, rule in enumerate(rules) for x in (F.lit(rule.kind), F.lit(i))])
    ranked = F.array_sort(F.transform(F.flatten(F.array(*found)), lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    secrets = F.transform(ranked, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return joined.withColumn("secrets", secrets).drop("__key", "__rules")
