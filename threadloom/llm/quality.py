"""Rule-based quality filter that tries cheap, selective rules first."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from inspect import signature

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadloom.session import cut_lineage

SPACE = " \t\n\x0b\f\r"
SHORTEST = 0.005  # seconds; cheaper rules can't be told apart


def _n_words(text: Column, words: Column) -> Column:
    return F.size(words).cast("long")


def _word_chars(text: Column, words: Column) -> Column:
    return F.length(F.array_join(words, "")).cast("long")


def _n_symbols(text: Column, words: Column) -> Column:
    return F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long")


def _n_capitals(text: Column, words: Column) -> Column:
    return F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long")


def _n_lines(text: Column, words: Column) -> Column:
    return F.size(_lines(text)).cast("long")


def _n_dup_lines(text: Column, words: Column) -> Column:
    lines = _lines(text)
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")


def _n_repeat_words(text: Column, words: Column) -> Column:
    """Words in three-word windows that occur at least twice."""
    places = F.sequence(F.lit(0), F.size(words) - 3)
    hashes = F.transform(places, lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))
    # Only texts with equal hashes pay for the exact comparison: sorted, equal windows are neighbours.
    windows = F.sort_array(F.transform(places, lambda i: F.struct(words[i].alias("a"), words[i + 1].alias("b"), words[i + 2].alias("c"), i.alias("i"))))

    def repeats(found: Column) -> Column:
        def like(x: Column, y: Column) -> Column:
            return F.coalesce((x["a"] == y["a"]) & (x["b"] == y["b"]) & (x["c"] == y["c"]), F.lit(False))

        kept = F.filter(found, lambda x, k: like(x, F.get(found, k - 1)) | like(x, F.get(found, k + 1)))
        return F.aggregate(
            F.sort_array(F.transform(kept, lambda x: x["i"])),
            F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda acc, i: F.struct((acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"), i.alias("last")),
            lambda acc: acc["n"],
        )

    # a one-element transform keeps the sorted windows from being built anew for each use
    exact = F.transform(F.array(windows), repeats)[0]
    unlike = F.transform(F.array(hashes), lambda h: F.size(F.array_distinct(h)) == F.size(h))[0]
    return F.when(F.size(words) < 4, 0).when(unlike, 0).otherwise(exact).cast("long")


MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": _n_words,
    "word_chars": _word_chars,
    "n_symbols": _n_symbols,
    "n_capitals": _n_capitals,
    "n_lines": _n_lines,
    "n_dup_lines": _n_dup_lines,
    "n_repeat_words": _n_repeat_words,
}


@dataclass(frozen=True)
class Rule:
    """Reject a text when ``rejects`` holds; its parameters name the measures it needs."""

    name: str
    rejects: Callable[..., Column]

    def condition(self, text: Column, words: Column, known: Sequence[str] = ()) -> Column:
        """Measures in ``known`` are columns already; others are computed when the rule is reached."""
        needs = signature(self.rejects).parameters
        return self.rejects(*(F.col(m) if m in known else MEASURES[m](text, words) for m in needs))


#: Too short or repetitive texts, symbol-ridden markup, shouting, repeated lines, and words of unusual length.
RULES = (
    Rule("few_words", lambda n_words: n_words < 50),
    Rule("repeated_words", lambda n_repeat_words, n_words: 100 * n_repeat_words > 50 * n_words),
    Rule("symbols", lambda n_symbols, n_words: 2 * n_symbols > n_words),
    Rule("capitals", lambda n_capitals, word_chars: 2 * n_capitals > word_chars),
    Rule("repeated_lines", lambda n_dup_lines, n_lines: 2 * n_dup_lines > F.greatest(n_lines, F.lit(4))),
    Rule("word_length", lambda word_chars, n_words: ~(word_chars / F.greatest(n_words, F.lit(1))).between(2, 20)),
)


def _prepared(docs: DataFrame, text: str) -> DataFrame:
    """Each row as ``doc``, with its text and its words (runs without ASCII white space)."""
    whole = F.coalesce(docs[text].cast("string"), F.lit(""))
    bare = F.btrim(whole, F.lit(SPACE))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, "[ \\t-\\r]+"))
    return docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc"), whole.alias("text"), words.alias("words"))


def order_rules(docs: DataFrame, text: str, rules: Sequence[Rule] = RULES, sample_rows: int = 2000, seed: int = 7) -> list[Rule]:
    """Sort rules by rejections per second, both measured on about ``sample_rows`` random rows.

    What any job takes, known from a rule without work, is not counted as a rule's cost.
    The order changes the work, never the verdict: a text is kept if no rule rejects it.
    """
    fraction = min(1.0, sample_rows / max(1, docs.count()))
    sample = cut_lineage(_prepared(docs.select(docs[text].alias("text")).sample(fraction, seed), "text").select("text", "words"), "rule-sample")

    def measured(condition: Column) -> tuple[int, float]:
        """Rejected rows, and the shorter time of two runs, as the first compiles code too."""
        counted, seconds = sample.agg(F.count_if(condition)), []
        for _ in range(2):
            begun = time.perf_counter()
            hits = counted.first()[0]
            seconds.append(time.perf_counter() - begun)
        return hits, min(seconds)

    _, idle = measured(F.col("words").isNull() | F.col("text").isNull())
    rate = {}
    for rule in rules:
        hits, seconds = measured(rule.condition(F.col("text"), F.col("words")))
        rate[rule] = hits / max(seconds - idle, SHORTEST)
    return sorted(rules, key=lambda r: -rate[r])


def judge(docs: DataFrame, text: str, rules: Sequence[Rule] = RULES, report: Sequence[str] = (), sample_rows: int = 2000) -> DataFrame:
    """Name the first rule that rejects each text, trying rules in the order of ``order_rules``.

    Returns ``doc`` (the whole input row as a struct, so no column can clash), the measures
    named in ``report``, and ``rejected_by`` (null: kept). Later rules are not evaluated once
    one rejects. A null text counts as empty; repeated rows are judged alike; an empty
    table gives an empty result.
    """
    measured = _prepared(docs, text).select("*", *(MEASURES[m](F.col("text"), F.col("words")).alias(m) for m in report))
    ordered = order_rules(docs, text, rules, sample_rows)

    def first(row: Column) -> Column:
        return F.coalesce(*(F.when(r.condition(row["text"], row["words"], report), r.name) for r in ordered))

    # the one-element array keeps the words from being split anew at each use when a filter is pushed down
    rejected = F.transform(F.array(F.struct("text", "words")), first)[0]
    return measured.select("doc", *report, rejected.alias("rejected_by"))


def keep_good(docs: DataFrame, text: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with their own columns."""
    return judge(docs, text, rules).where("rejected_by IS NULL").select("doc.*")
