"""Secrets in texts: credentials in a known form, and strings that look randomly drawn.

Known forms are assignments to names such as ``password``, cloud access keys and long
hexadecimal keys. Other keys have no form of their own but are random, which names, words
and paths are not. Every long unbroken string with letters and digits is therefore taken for
an encoding (hexadecimal, base 32, 36, 62 or 64) and tested as a random draw of its signs:

* chi-squared: do all signs of the alphabet come about equally often?
* runs: does the string change between the alphabet's halves about every other time?
* serial correlation: does a sign say nothing about the next?

The moments of the three statistics depend on the string's length, so strings of every
length are judged alike. Fisher's method combines the three into one probability, the
string's *evenness*. Random strings have every evenness equally often; ordinary ones have a
low one. From how many strings of an encoding and length class lie in the upper half
follows how many random ones there are at every evenness, and what exceeds them is ordinary. Each
class gets the lowest limit above which at most ``FALSE_SHARE`` of its strings are ordinary.

All of this is built from Spark's own functions, and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds of secrets in a known form, their patterns and what else a match must fulfil.
#: A longest run of 32 signs or more is one that a pattern without a least length finds too.
KNOWN: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "assign": (ASSIGNED, lambda found: F.length(F.regexp_extract(found, ASSIGNED, 2)) >= 8),
    "access": (r"AKIA[A-Z0-9]{12,}", lambda found: F.lit(True)),
    "hex": (r"[0-9a-f]{32,}", lambda found: F.lit(True)),
}
RANDOM = "random"
KINDS = [*KNOWN, RANDOM]

LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
#: Alphabets in the order in which they are tried; the first that holds every sign is taken.
ALPHABETS = [DIGITS + "abcdef", DIGITS + "ABCDEF", UPPER + "234567", DIGITS + LOWER,
             UPPER + LOWER + DIGITS, UPPER + LOWER + DIGITS + "+/", UPPER + LOWER + DIGITS + "-_"]
LONG_STRING = r"[A-Za-z0-9+/_-]{20,}"
STEPS = 20
FALSE_SHARE = 0.05

_SPANS = "array<struct<start:int,rank:int,end:int>>"


def spans(text: Column, pattern: str, rank: int, fits: Callable[[Column], Column]) -> Column:
    """Where ``pattern`` matches in ``text``, from left to right and without overlaps, as
    code points. A match that does not fit is left out but still covers its place."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    before = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(so_far: Column, match: Column) -> Column:
        begin = so_far["at"] + F.length(match["before"])
        end = begin + F.length(match["found"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        more = F.concat(so_far["spans"], F.array(span))
        return F.struct(end.alias("at"), F.when(fits(match["found"]), more).otherwise(so_far["spans"]).alias("spans"))

    matches = F.zip_with(before, found, lambda b, f: F.struct(b.alias("before"), f.alias("found")))
    return F.aggregate(matches, start, step, lambda so_far: so_far["spans"])


def encoding(string: Column) -> Column:
    """The alphabet that ``string`` is written in; NULL without both a letter and a digit."""
    fits = [(F.translate(string, alphabet, "") == "", alphabet) for alphabet in ALPHABETS]
    first = reduce(lambda rest, case: F.when(case[0], F.lit(case[1])).otherwise(rest), reversed(fits),
                   F.lit(None).cast("string"))
    return F.when(string.rlike("[0-9]") & string.rlike("[A-Za-z]"), first)


def _two_sided(z: Column) -> Column:
    """How likely a standard normal value lies at least as far from 0 as ``z`` (to 0.0003)."""
    far = F.abs(z)
    return 2 / (1 + F.exp(F.least(1.5976 * far + 0.070565 * F.pow(far, 3), F.lit(600.0))))


def evenness(string: Column, alphabet: Column) -> Column:
    """The combined probability of the three tests that ``string`` is a random draw of the
    signs of ``alphabet``; near 0 for words, names, paths and sequences."""
    n, k = F.length(string).cast("double"), F.length(alphabet).cast("double")
    signs = F.split(string, "")
    squares = F.aggregate(F.array_distinct(signs), F.lit(0.0), lambda total, sign: total + F.pow(
        n - F.length(F.replace(string, sign, F.lit(""))), F.lit(2.0)))
    uniformity = (k / n * squares - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
    places = F.transform(signs, lambda sign: F.position(sign, alphabet) - (k + 1) / 2)
    pairs = F.zip_with(F.slice(places, F.lit(1), F.size(places) - 1), F.slice(places, F.lit(2), F.size(places) - 1),
                       lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    changes = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + F.when(p["a"] * p["b"] < 0, 1.0).otherwise(0.0))
    products = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + p["a"] * p["b"])
    runs = (2 * changes - (n - 1)) / F.sqrt(n - 1)
    serial = 12 * products / ((k * k - 1) * F.sqrt(n - 1))
    half = -sum(F.ln(_two_sided(z)) for z in (uniformity, runs, serial))
    return F.exp(-half) * (1 + half + half * half / 2)


def _class_of(string: Column, alphabet: Column) -> Column:
    """Strings of one alphabet and within a factor of two in length are judged together."""
    return F.concat_ws(" ", alphabet, F.floor(F.log2(F.length(string).cast("double"))).cast("string"))


def evenness_limits(texts: DataFrame) -> dict[str, float]:
    """The least evenness that counts as random, by class of strings, over all of ``texts``
    (text). A class without a limit has no random strings. At most ``STEPS`` counts for each
    class reach one task, and a few dozen limits the driver."""
    string, alphabet = F.col("string"), F.col("alphabet")
    tested = (texts.select(F.explode(F.regexp_extract_all("text", F.lit(LONG_STRING), F.lit(0))).alias("string"))
              .withColumn("alphabet", encoding(string)).where(alphabet.isNotNull())
              .select(_class_of(string, alphabet).alias("class"), F.least(
                  F.floor(evenness(string, alphabet) * STEPS), F.lit(STEPS - 1)).alias("step")))
    counts = tested.groupBy("class", "step").agg(F.count(F.lit(1)).alias("strings"))
    upper = F.sum(F.when(F.col("step") >= STEPS // 2, F.col("strings")).otherwise(0)).over(
        Window.partitionBy("class"))
    above = F.sum("strings").over(Window.partitionBy("class").orderBy(F.desc("step")))
    random = upper / (STEPS - STEPS // 2) * (STEPS - F.col("step"))
    limits = (counts.select("class", "step", upper.alias("upper"), above.alias("above"), random.alias("random"))
              .where((F.col("upper") > 0) & (F.col("above") - F.col("random") <= FALSE_SHARE * F.col("above")))
              .groupBy("class").agg((F.min("step") / STEPS).alias("limit")))
    return {row["class"]: row["limit"] for row in limits.collect()}


def find_secrets(documents: DataFrame) -> DataFrame:
    """``(doc_id, secrets)`` for every row of ``documents`` (doc_id, text; further columns are
    ignored): the secrets' places as ``(start, rank, end)`` in code points, end exclusive, by
    start and then rank, the kind's place in ``KINDS``. NULL counts as an empty text. Known
    forms may overlap each other; a random string is listed where none of them is."""
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    limits = evenness_limits(documents)
    text = F.col("text")
    known = F.array_sort(F.concat(*[spans(text, pattern, rank, fits)
                                    for rank, (pattern, fits) in enumerate(KNOWN.values())]))
    if not limits:
        return documents.select("doc_id", known.alias("secrets"))
    limit_of = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])

    def is_random(string: Column) -> Column:
        alphabet = encoding(string)
        return F.coalesce(evenness(string, alphabet) >= limit_of[_class_of(string, alphabet)], F.lit(False))

    random = F.filter("random", lambda r: ~F.exists(
        "known", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))
    return (documents.select("doc_id", known.alias("known"),
                             spans(text, LONG_STRING, len(KNOWN), is_random).alias("random"))
            .select("doc_id", F.array_sort(F.concat("known", random)).alias("secrets")))


def written(secrets: Column) -> Column:
    """Places of secrets as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", kinds[s["rank"]], s["start"], s["end"])), ",")
