"""Quality rules learned from labelled documents: an ordered list of readable conditions.

Sequential covering learns one rule at a time. A rule grows by the threshold
condition that best separates junk from good text among the rows it still
holds, is pruned of conditions that held-back rows don't support, and takes the
rows it covers out of the data for the next rule. The list becomes one Spark
CASE expression; everything here is built-in Spark functions.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shares and lengths that conditions may test, from the counts of :func:`text_counts`.
MEASURES = {
    "symbol_share": "n_symbols / greatest(n_chars_all, 1)",
    "bang_share": "n_bangs / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_lines": "CAST(n_dup_lines AS double)",
    "mean_word": "word_chars / greatest(n_words, 1)",
    "words": "CAST(n_words AS double)",
}
_SPACE = "[\\x20\\x09-\\x0D]+"


def _without(text: str, pattern: str) -> Column:
    return F.char_length(F.regexp_replace(text, pattern, ""))


def text_counts(docs: DataFrame, window: int = 8) -> DataFrame:
    """Counts over the whole text of every document (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_words`` (runs without white space), ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (words in ``window``-word sequences that the text
    has more than once) and counts of all characters, capitals, digits and
    exclamation marks. A null text counts as empty; every row is counted apart.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("t")).select(
        "doc_id", "t", F.array_remove(F.split("t", _SPACE), "").alias("w"))
    hashes = text.withColumn("h", F.transform("w", lambda w: F.xxhash64(w)))
    reach = 1
    while reach < window:  # hashes of 2, 4, 8 words from those of half as many
        both = F.zip_with(F.slice("h", 1, F.greatest(F.size("h") - reach, F.lit(0))), F.slice("h", reach + 1, F.greatest(F.size("h"), F.lit(1))),
                          lambda a, b: F.xxhash64(a, b))
        hashes, reach = hashes.withColumn("h", both), 2 * reach
    places = F.array_sort(F.transform("h", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    sorted_places = hashes.withColumn("s", F.when(F.size(F.array_distinct("h")) < F.size("h"), places))
    again = F.filter(F.transform("s", lambda s, i: F.when(
        (F.get("s", i - 1)["h"] == s["h"]) | (F.get("s", i + 1)["h"] == s["h"]), s["i"])), lambda i: i.isNotNull())
    repeated = sorted_places.withColumn("r", F.array_sort(again))
    covered = F.aggregate(F.transform("r", lambda at, i: F.least(
        F.lit(window), F.coalesce(F.get("r", i + 1) - at, F.lit(window)))), F.lit(0), lambda a, b: a + b)
    lines = F.filter(F.split("t", "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    chars = F.char_length("t")
    return repeated.withColumn("lines", lines).select(
        "doc_id", *[c.cast("long").alias(name) for name, c in {
            "n_words": F.size("w"), "word_chars": _without("t", _SPACE),
            "n_symbols": chars - F.char_length(F.translate("t", "#*$%&|<>", "")),
            "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
            "n_repeat_words": F.coalesce(covered, F.lit(0)), "n_chars_all": chars,
            "n_upper": chars - _without("t", "\\p{Lu}+"), "n_digits": chars - _without("t", "[0-9]+"),
            "n_bangs": chars - F.char_length(F.translate("t", "!", ""))}.items()])


class Condition(NamedTuple):
    measure: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold!r}D"


class Rule(NamedTuple):
    """Junk if all conditions hold."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def case_expression(rules: list[Rule]) -> str:
    """The ordered list as SQL over :data:`MEASURES`: false for junk, true for what no rule catches."""
    return "CASE " + " ".join(f"WHEN {rule} THEN false" for rule in rules) + " ELSE true END" if rules else "true"


def _gain(junk: int, good: int, all_junk: int, all_good: int) -> float:
    """How much purer and how large what a condition keeps is (FOIL's information gain)."""
    return junk * (math.log2(junk / (junk + good)) - math.log2(all_junk / (all_junk + all_good))) if junk else 0.0


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> Condition | None:
    """The best single threshold, from one histogram of labels per measure."""
    bins = F.explode(F.array(*[F.struct(F.lit(m).alias("m"), sum(
        ((F.col(m) > c).cast("int") for c in values), F.lit(0)).alias("bin")) for m, values in cuts.items()]))
    counts = rows.select("junk", bins.alias("b")).groupBy("b.m", "b.bin").agg(
        F.sum("junk").alias("junk"), F.sum(1 - F.col("junk")).alias("good")).collect()
    junk, good = (sum(r[c] for r in counts if r["m"] == next(iter(cuts))) for c in ("junk", "good"))
    best, found = 1e-9, None
    for measure, values in cuts.items():
        own = [r for r in counts if r["m"] == measure]
        for k, threshold in enumerate(values):
            for above in (True, False):
                held = [r for r in own if (r["bin"] > k) == above]
                gain = _gain(sum(r["junk"] for r in held), sum(r["good"] for r in held), junk, good)
                if gain > best:
                    best, found = gain, Condition(measure, above, threshold)
    return found


def learn_rules(labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3, precision: float = 0.8) -> list[Rule]:
    """Learn rules for junk from ``labelled`` (``doc_id``, the measures, ``junk`` 0 or 1).

    A third of the rows, by a hash of ``doc_id``, is held back for pruning.
    Learning ends when a rule is right on held-back rows less often than
    ``precision``, or nothing is left to catch. No rows, or one label only,
    give no rules. The driver sees counts per measure and threshold, never rows.
    """
    held_back = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    spread = labelled.select(*[F.percentile_approx(m, [i / 24 for i in range(1, 24)], 1000).alias(m) for m in MEASURES]).first()
    cuts = {m: sorted(set(spread[m] or [])) for m in MEASURES}
    cuts = {m: values for m, values in cuts.items() if values}
    rules, rest = [], labelled
    while cuts and len(rules) < max_rules:
        growing, conditions = rest.where(~held_back), []
        while len(conditions) < max_conditions and (found := _best_condition(growing, cuts)):
            conditions.append(found)
            growing = growing.where(str(found))
        if not conditions:
            break
        parts = [Rule(tuple(conditions[:n])) for n in range(1, len(conditions) + 1)]
        counts = rest.where(held_back).agg(*[F.struct(F.count_if(F.expr(str(r)) & (F.col("junk") == 1)).alias("junk"),
                                                      F.count_if(F.expr(str(r)) & (F.col("junk") == 0)).alias("good"))
                                             for r in parts]).first()
        worth = [(c["junk"] - c["good"]) / max(c["junk"] + c["good"], 1) for c in counts]
        kept = max(range(len(parts)), key=lambda i: (round(worth[i], 2), -i))
        junk, good = counts[kept]
        if junk == 0 or junk < precision * (junk + good):
            break
        rules.append(parts[kept])
        rest = rest.where(f"NOT ({parts[kept]})")
    return rules
