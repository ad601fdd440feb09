"""Secrets in documents: plain patterns, and weaker ones that count only together.

Some patterns are proof enough on their own. A login name, a random-looking
string or an address is not; it is reported when the parts that complete it
stand close by in the same document, as they do in a pasted configuration.
Everything here is built-in Spark functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.workspace import Workspace


class Part(NamedTuple):
    """A pattern, the group of it that holds the value, and what the value must be like."""

    kind: str
    role: str
    pattern: str
    group: int = 0
    value: str = ""
    weak: bool = False


_SETS = r"""["']?\x20*[:=]\x20*["']?"""
PARTS = [
    Part("assign", "secret", rf"(?i:(password|passwd|secret|token|api_?key)){_SETS}([A-Za-z0-9+/_.=-]+)", 2, "^.{6}"),
    Part("access", "identifier", r"AKIA[A-Z0-9]{16,}"),
    Part("hex", "secret", r"[0-9a-f]{24,}"),
    Part("login", "identifier",
         rf"(?i:(?<![A-Za-z])(user|username|login|account|client_?id)){_SETS}([A-Za-z0-9@+_.-]+)", 2, "^.{3}", weak=True),
    Part("random", "secret", r"[A-Za-z0-9+/]{32,}={0,2}", 0, "(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])", weak=True),
    Part("endpoint", "endpoint", r"[A-Za-z][A-Za-z0-9+.-]{1,15}://[A-Za-z0-9@:/?&=%_.~-]+", weak=True),
]
BASE_KINDS = [part.kind for part in PARTS if not part.weak]
#: What has to stand near a weak part of each role.
COMPLETED_BY = {"identifier": ["secret"], "secret": ["identifier"], "endpoint": ["identifier", "secret"]}


def _matches(text: Column, number: int, part: Part) -> Column:
    """All matches in order, each with the length of the text between it and the one before."""
    found = F.regexp_extract_all(text, F.lit(part.pattern), F.lit(0))
    between = F.split(text, part.pattern, -1)
    value = (lambda m: F.regexp_extract(m, part.pattern, part.group)) if part.group else (lambda m: m)
    good = (lambda m: value(m).rlike(part.value)) if part.value else (lambda m: F.lit(True))
    return F.when(text.rlike(part.pattern), F.zip_with(
        found, F.slice(between, 1, F.size(found)),
        lambda m, gap: F.struct(F.lit(number).alias("kind"), F.char_length(gap).alias("gap"),
                                F.char_length(m).alias("length"), good(m).alias("good"))))


def find_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Spans of secrets in every document (``doc_id``, ``text``).

    Returns per row of ``docs``: ``doc_id``, ``text_hash`` (xxhash64 of the
    text) and ``spans``, sorted structs of ``start``, ``kind`` (its place in
    ``PARTS``) and ``end`` in characters, end exclusive. A weak part is
    reported if parts that complete it start within ``reach`` characters. Null
    and empty texts have no spans, repeated rows are searched apart, and other
    columns are ignored.

    Only matches are shuffled, never texts. The interval join between parts is
    a range window over each document's matches, so a document with very many
    of them makes no pairs.
    """
    text = F.coalesce("text", F.lit(""))
    scanned = Workspace(docs.sparkSession, "credentials").save(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"),
        F.array(*[_matches(text, i, part) for i, part in enumerate(PARTS)]).alias("found")), "matches")
    before = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    parts = (scanned.select("row", F.explode("found").alias("found")).select("row", F.posexplode("found").alias("nth", "m"))
             .select("row", "nth", "m.*").withColumn("end", F.sum(F.col("gap") + F.col("length")).over(before))
             .where("good").select("row", "kind", (F.col("end") - F.col("length")).alias("start"), "end"))
    role = F.element_at(F.array(*[F.lit(part.role) for part in PARTS]), F.col("kind") + 1)
    weak = F.element_at(F.array(*[F.lit(part.weak) for part in PARTS]), F.col("kind") + 1)
    near = Window.partitionBy("row").orderBy("start").rangeBetween(-reach, reach)
    complete = F.lit(False)
    for own, others in COMPLETED_BY.items():
        joined = F.lit(True)
        for other in others:
            joined &= F.max(role == other).over(near)
        complete |= (role == own) & joined
    spans = (parts.withColumn("complete", complete).where(~weak | F.col("complete")).groupBy("row")
             .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans")))
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return scanned.select("row", "doc_id", "text_hash").join(spans, "row", "left").select(
        "doc_id", "text_hash", F.coalesce("spans", none).alias("spans"))


def named(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-separated."""
    kinds = F.array(*[F.lit(part.kind) for part in PARTS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")


def redact(docs: DataFrame, mark: str = "[REDACTED]") -> DataFrame:
    """``docs`` with every reported span of ``text`` replaced by ``mark``; overlapping ones by a single mark.

    Rows and columns of any names, null and empty texts included, stay as they are otherwise; ``n_chars``, if there, is counted anew for changed texts.
    """
    found = (find_secrets(docs).where(F.size("spans") > 0)
             .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans"))
             .dropDuplicates(["_id", "_hash"]).alias("reported"))
    joined = docs.join(found, docs["doc_id"].eqNullSafe(F.col("reported._id")) & (F.xxhash64(docs["text"]) == F.col("reported._hash")), "left")
    ends = F.transform("reported._spans", lambda s, i: F.struct(
        s["start"].alias("start"), s["end"].alias("end"),
        F.coalesce(F.array_max(F.transform(F.slice("reported._spans", 1, i), lambda e: e["end"])), F.lit(0)).alias("done")))
    kept = F.transform(ends, lambda s: F.when(s["start"] >= s["done"], F.concat(
        F.substring(docs["text"], (s["done"] + 1).cast("int"), (s["start"] - s["done"]).cast("int")), F.lit(mark))).otherwise(""))
    last = F.array_max(F.transform("reported._spans", lambda s: s["end"])).cast("int")
    text = F.when(F.col("reported._spans").isNull(), docs["text"]).otherwise(
        F.concat(F.array_join(kept, ""), F.substring(docs["text"], last + 1, F.char_length(docs["text"]))))
    columns = {"text": text}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(F.col("reported._spans").isNull(), docs["n_chars"]).otherwise(
            F.char_length(text)).cast(docs.schema["n_chars"].dataType)
    return joined.select([columns[c].alias(c) if c in columns else docs[c] for c in docs.columns])
