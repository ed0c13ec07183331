"""Secrets in texts: known key formats, and strings too random to be words."""

from __future__ import annotations

import math
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known formats: the kind, its pattern, the group that must be long enough, and how long.
FORMATS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: The characters of encoded keys; unbroken runs of them, a window long or more, are candidates.
ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-"
WINDOW = 20
#: Character classes by rising breadth: a window, like a find, belongs to the first that holds all of it.
#: The last figure is the entropy, in bits a character, from which a window is too random.
CLASSES = (("random_hex", "^[0-9a-fA-F]+$", 3.0), ("random_alnum", "^[0-9A-Za-z]+$", 3.8), ("random_base64", "", 3.9))
PLACEHOLDERS = r"(?i:example|placeholder|changeme|dummy|sample|xxxxxx)|000000|01234567|12345678|abcdefgh"
#: Finds that are no keys: no digit at all (words, names, paths, rulers), placeholders, and counting runs.
ALLOWED = rf"^[^0-9]++$|{PLACEHOLDERS}"
#: A placeholder that is a word or number of its own, such as a folder's name. What stands beside it is judged without it.
APART = rf"(?<![0-9A-Za-z])(?:[A-Z]?[a-z]{{0,12}}|[A-Z]{{0,12}}|[0-9]{{0,12}})(?:{PLACEHOLDERS})[A-Za-z]{{0,12}}[0-9]{{0,12}}(?![0-9A-Za-z])"

#: Paths and compound names such as ``guides/python-3/first_steps`` are cut here, also between the words of ``FirstSteps``.
JOINTS = r"[/_=+-]+|(?<=[a-z])(?=[A-Z](?:[a-z]|$))"
#: A part of a path: a word, a short number, or a word with a short number behind it.
PATH_PART = r"^(?:[A-Z]?[a-z]*|[A-Z]*)[0-9]{0,4}$"

PLACES = "array<struct<start:int,end:int,hit:string>>"
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _places(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches: start, end (code points, end exclusive) and the match."""

    def walk(both: Column) -> Column:
        def add(acc: Column, i: Column) -> Column:
            start = acc["at"] + F.length(both["gaps"][i])
            end = start + F.length(both["hits"][i])
            return F.struct(end.alias("at"), F.array_append(acc["out"], F.struct(start.alias("start"), end.alias("end"), both["hits"][i].alias("hit"))).alias("out"))

        begin = F.struct(F.lit(0).alias("at"), F.array().cast(PLACES).alias("out"))
        return F.aggregate(F.sequence(F.lit(0), F.size(both["hits"]) - 1), begin, add, lambda acc: acc["out"])

    # the gaps are the texts between the same matches, so lengths add up to places
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return _with(hits, lambda found: F.when(F.size(found) > 0, _with(F.struct(F.split(text, pattern).alias("gaps"), found.alias("hits")), walk)).otherwise(F.array().cast(PLACES)))


def _known(text: Column, rank: int) -> Column:
    kind, pattern, group, least = FORMATS[rank]
    places = F.filter(_places(text, pattern), lambda m: F.length(F.regexp_extract(m["hit"], pattern, group)) >= least)
    return F.transform(places, lambda m: F.struct(m["start"], F.lit(rank).alias("rank"), m["end"], F.lit(kind).alias("kind")))


def _random_part(hit: Column, *thresholds: Column) -> Column:
    """From the first to the last window of ``hit`` whose Shannon entropy reaches the threshold.

    ``thresholds`` has one for all windows, or one for each of ``CLASSES``: a window's own characters tell its class.

    The window slides one character at a time. A character's count changes by one as it enters or
    leaves, and with it one term of ``sum(n * log2(n))``, from which the entropy follows.
    """
    hexes, alnums, others = thresholds if len(thresholds) > 1 else thresholds * 3
    terms = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 2)))
    digits, letters = F.lit(10), F.lit(len("0123456789" + string.ascii_letters))

    def slide(numbers: Column, acc: Column, i: Column) -> Column:
        enters = F.get(numbers, i - 1)
        leaves = F.when(i > WINDOW, F.get(numbers, i - WINDOW - 1)).otherwise(0)
        less = F.when(leaves > 0, F.get(acc["counts"], leaves - 1)).otherwise(0)
        more = F.get(acc["counts"], enters - 1) - F.when(enters == leaves, 1).otherwise(0)
        total = acc["total"] - F.get(terms, less) + F.when(less > 0, F.get(terms, less - 1)).otherwise(0.0) - F.get(terms, more) + F.get(terms, more + 1)
        in_hex = (enters <= digits + 6) | enters.between(digits + 27, digits + 32)  # a to f follow the digits, A to F the small letters
        not_hex = F.when(~in_hex, i).otherwise(acc["not_hex"])
        not_alnum = F.when(enters > letters, i).otherwise(acc["not_alnum"])
        threshold = F.when(i - not_hex >= WINDOW, hexes).when(i - not_alnum >= WINDOW, alnums).otherwise(others)
        high = (i >= WINDOW) & (F.lit(math.log2(WINDOW)) - total / WINDOW >= threshold)
        return F.struct(
            F.transform(acc["counts"], lambda n, k: n + F.when(k == enters - 1, 1).otherwise(0) - F.when(k == leaves - 1, 1).otherwise(0)).alias("counts"),
            total.alias("total"),
            not_hex.alias("not_hex"),
            not_alnum.alias("not_alnum"),
            F.when(high, F.coalesce(acc["first"], i - WINDOW)).otherwise(acc["first"]).alias("first"),
            F.when(high, i).otherwise(acc["last"]).alias("last"),
        )

    begin = F.struct(
        F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(0).alias("not_hex"),  # the last place of a character that is no hex digit
        F.lit(0).alias("not_alnum"),
        F.lit(None).cast("int").alias("first"),
        F.lit(None).cast("int").alias("last"),
    )
    # Each character as its place in the alphabet, found once: looking characters up in the text would take ever longer.
    numbers = F.transform(F.split(hit, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    places = F.sequence(F.lit(1), F.length(hit))
    return _with(numbers, lambda n: F.aggregate(places, begin, lambda acc, i: slide(n, acc, i), lambda acc: F.struct(acc["first"].alias("first"), acc["last"].alias("last"))))


def _is_path(hit: Column) -> Column:
    """Whether ``hit`` is made of words and short numbers only. Encoded keys mix letters, cases and digits within a part."""
    return F.forall(F.split(hit, JOINTS), lambda part: part.rlike(PATH_PART))


def _random(text: Column) -> Column:
    runs = F.filter(_places(text, f"[0-9A-Za-z+/_=-]{{{WINDOW},}}"), lambda m: m["hit"].rlike("[0-9]"))

    def pieces(run: Column) -> Column:
        found = _places(run["hit"], f"{APART}|(?:(?!{APART}).)++")
        long = F.filter(found, lambda m: (F.length(m["hit"]) >= WINDOW) & ~m["hit"].rlike(f"^{APART}$"))
        return F.transform(long, lambda m: F.struct((run["start"] + m["start"]).alias("start"), (run["start"] + m["end"]).alias("end"), m["hit"].alias("hit")))

    def judge(m: Column) -> Column:
        part = _random_part(m["hit"], *(F.lit(c[2]) for c in CLASSES))
        return _with(part, lambda p: F.struct((m["start"] + p["first"]).alias("start"), (m["start"] + p["last"]).alias("end"), F.substr(m["hit"], p["first"] + 1, p["last"] - p["first"]).alias("hit")))

    def named(m: Column) -> Column:
        rank, kind = (F.coalesce(*(F.when(m["hit"].rlike(c[1]), F.lit(v)) for c, v in zip(CLASSES, values))) for values in (range(len(FORMATS), len(FORMATS) + len(CLASSES)), [c[0] for c in CLASSES]))
        return F.struct(m["start"], rank.alias("rank"), m["end"], kind.alias("kind"))

    parts = F.transform(F.flatten(F.transform(runs, pieces)), judge)
    return F.transform(F.filter(parts, lambda m: m["start"].isNotNull() & ~m["hit"].rlike(ALLOWED) & ~_is_path(m["hit"])), named)


def secret_spans(text: Column) -> Column:
    """All secrets of a text, as structs of start, rank, end and kind, by start and then kind.

    Places count code points; the end is exclusive. Known formats are found apart from each other,
    so spans of different kinds may overlap. A null or empty text gives an empty array.
    """
    whole = F.coalesce(text, F.lit(""))
    found = F.concat(*(_known(whole, rank) for rank in range(len(FORMATS))), _random(whole))
    return F.sort_array(found.cast(SPANS))


def find_secrets(docs: DataFrame, text: str) -> DataFrame:
    """Each row of ``docs`` as the struct ``doc``, beside ``secrets``, its spans (see ``secret_spans``).

    Rows stay as they are, repeated ones too; no column can clash; an empty table gives an empty result.
    """
    return docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc"), secret_spans(docs[text].cast("string")).alias("secrets"))


def mask(text: Column, spans: Column, by: str = "[SECRET]") -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by ``by``."""

    def cut(acc: Column, s: Column) -> Column:
        apart = s["start"] >= acc["at"]
        kept = F.concat(acc["out"], F.substr(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(by))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when(apart, kept).otherwise(acc["out"]).alias("out"))

    rest = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut, lambda acc: F.concat(acc["out"], F.substr(text, acc["at"] + 1)))
    return F.when(F.size(spans) > 0, rest).otherwise(text)
