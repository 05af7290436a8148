"""Secrets in texts, found through an inverted index of trigrams.

Each rule's pattern says which trigrams a text must hold to match at all. The index
lists the documents of each of those trigrams; intersecting the lists leaves few
candidates for the pattern itself. Rules without such trigrams scan every text. All
of it runs as DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret; ``value`` is the group whose text must have ``least`` characters."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
MASK = "[SECRET]"
SPANS = "array<struct<start:bigint,rank:int,kind:string,end:bigint>>"
#: Spellings of one stretch of a pattern, at most; a stretch with more gives no trigrams.
MAX_SPELLINGS = 16


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """What a matching text must hold, in lower case.

    Of each clause, at least one set of trigrams must be there as a whole. No clause
    means that the pattern demands no trigram.
    """
    clauses: list[list[set[str]]] = []

    def close(spellings: list[str]) -> list[str]:
        if all(len(s) > 2 for s in spellings):
            clauses.append([{s[k : k + 3] for k in range(len(s) - 2)} for s in spellings])
        return [""]

    def finite(items: object) -> list[str] | None:
        """All spellings of a part, or None if there are too many to list."""
        found = [""]
        for kind, value in items:
            if kind is op.LITERAL:
                more = [chr(value).lower()]
            elif kind is op.SUBPATTERN:
                more = finite(value[3])
            elif kind is op.BRANCH:
                parts = [finite(branch) for branch in value[1]]
                more = None if None in parts else [s for part in parts for s in part]
            elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
                more = sorted({chr(v).lower() for _, v in value})
            elif kind is op.MAX_REPEAT and value[1] <= 2:
                part = finite(value[2])
                more = part and ["".join(x) for n in range(value[0], value[1] + 1) for x in product(part, repeat=n)]
            else:
                more = None
            if more is None or len(found) * len(more) > MAX_SPELLINGS:
                return None
            found = [a + b for a in found for b in more]
        return found

    open_spellings = [""]
    for item in _parser.parse(pattern):
        more = finite([item])
        if more is None or len(open_spellings) * len(more) > MAX_SPELLINGS:
            open_spellings = close(open_spellings)
        else:
            open_spellings = [a + b for a in open_spellings for b in more]
    close(open_spellings)
    return clauses


def trigram_postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index: one row for each of ``trigrams`` and each text (``key``, ``text``) that holds it in either case."""
    folded = texts.select("key", F.lower("text").alias("folded"))
    held = F.array_compact(F.array(*(F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in trigrams)))
    return folded.select("key", F.explode(held).alias("trigram"))


def _matches_query(clauses: list[list[set[str]]]) -> Column:
    """Whether a document is in the postings that a rule's query asks for."""
    found = F.lit(True)
    for clause in clauses:
        either = F.lit(False)
        for trigrams in clause:
            either = either | (F.size(F.array_except(F.array(*map(F.lit, sorted(trigrams))), "held")) == 0)
        found = found & either
    return found


def _spans(rule: Rule, order: int) -> Column:
    """Places of all matches of a rule in ``text``, from the lengths of the matches and of what lies between them."""
    pattern = F.lit(rule.pattern)
    state = f"struct<at:bigint,found:{SPANS}>"
    empty = F.struct(F.lit(0).cast("long"), F.array()).cast(state)
    parts = F.arrays_zip(
        F.regexp_extract_all("text", pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all("text", pattern, F.lit(rule.value)).alias("value"),
        F.slice(F.split("text", rule.pattern, -1), 1, F.size(F.regexp_extract_all("text", pattern, F.lit(0)))).alias("before"),
    )

    def step(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.length(part["before"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        longer = F.when(F.length(part["value"]) >= rule.least, F.array_append(seen["found"], span)).otherwise(seen["found"])
        return F.struct(end.alias("at"), longer.alias("found")).cast(state)

    located = F.aggregate(parts, empty, step, lambda seen: seen["found"])
    return F.when(F.regexp_like("text", pattern), located).otherwise(F.array().cast(SPANS))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All columns of ``docs`` and ``secrets``: the spans (``start``, ``rank``, ``kind``, ``end``) by start, then rule.

    Starts and ends count code points, the end being exclusive. Null and empty texts have no spans.
    Repeated rows stay, and so do other columns, except that ``secrets`` is replaced.
    """
    kept = [c for c in docs.columns if c != "secrets"]
    columns = [c for c in kept if c != "text"]
    docs = docs.select("text", F.struct(F.lit(0), *(f"`{c}`" for c in columns)).alias("_row"))
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({t for clauses in queries.values() for clause in clauses for s in clause for t in s})
    key = F.struct(F.xxhash64("text").alias("a"), F.hash("text").alias("b"), F.length("text").alias("c"))
    asked = [rule.kind for rule in rules if queries[rule.kind]]
    wanted = F.array_compact(F.array(*(F.when(_matches_query(queries[k]), F.lit(k)) for k in asked)))
    texts = docs.where("text is not null").select(key.alias("key"), "text")
    held = trigram_postings(texts, trigrams).groupBy("key").agg(F.collect_set("trigram").alias("held"))
    candidates = held.select(F.col("key").alias("_key"), wanted.alias("_rules")).where(F.size("_rules") > 0)
    joined = docs.join(candidates, key == F.col("_key"), "left")
    found = []
    for order, rule in enumerate(rules):
        spans = _spans(rule, order)
        if queries[rule.kind]:
            spans = F.when(F.array_contains("_rules", rule.kind), spans)
        found.append(F.coalesce(spans, F.array().cast(SPANS)))
    own = [F.col("text") if c == "text" else F.col(f"_row.`{c}`").alias(c) for c in kept]
    return joined.select(*own, F.array_sort(F.concat(*found)).alias("secrets"))


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mask; overlapping ones share it."""
    state = "struct<at:bigint,text:string>"

    def step(seen: Column, span: Column) -> Column:
        gap = F.substring("text", (seen["at"] + 1).cast("int"), (span["start"] - seen["at"]).cast("int"))
        apart = F.struct(span["end"].alias("at"), F.concat(seen["text"], gap, F.lit(MASK)).alias("text"))
        over = F.struct(F.greatest(seen["at"], span["end"]).alias("at"), seen["text"].alias("text"))
        return F.when((span["start"] >= seen["at"]), apart.cast(state)).otherwise(over.cast(state))

    start = F.struct(F.lit(0).cast("long"), F.lit("")).cast(state)
    masked = F.aggregate("secrets", start, step, lambda s: F.concat(s["text"], F.substring("text", (s["at"] + 1).cast("int"), F.length("text"))))
    found = find_secrets(docs.select("text", F.struct("*").alias("row")), rules)
    text = F.when(F.size("secrets") > 0, masked).otherwise(F.col("text")).alias("text")
    return found.select(*(text if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count and list the secrets of every document."""
    found = find_secrets(spark.read.parquet(f"{landing_dir}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))
    return found.select(
        "doc_id", *(count(rule.kind) for rule in BASE_RULES), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans")
    )
