"""Find credentials in text, by known forms and by a battery of randomness tests.

Known forms are assignments to names such as ``password``, access keys and long
hexadecimal strings. Beyond them, every long unbroken token is tested. Its symbols
must look drawn by chance: spread evenly over the alphabet of its encoding and
over that alphabet's capitals, small letters and digits (chi-squared), high and low
ones alternating as often as by chance (runs), none saying anything about the next
(serial correlation). Names made of words fail this, as they have few capitals. And
it must not be ordinary text, as long words are. How often each letter or digit follows
another in ordinary text is measured on all documents, and gives the chance of the
token's symbols in text of its encoding and length. Text comes out r times less
likely than random symbols at most once in r times, which bounds each token's
chance of being ordinary. The Benjamini-Hochberg rule over all tokens of the corpus
then keeps the share of false finds below ``FALSE_SHARE``.

Everything runs as Spark SQL functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.frames import table

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
MARKS = "[+/_-]"
KINDS = ("assign", "access", "hex", "random")
SHORTEST_VALUE = 6
FALSE_SHARE = 0.05
UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
SYMBOLS = DIGITS + LOWER
#: Runs and serial correlation of random symbols exceed this once in a thousand times.
MOST_ORDER = 13.8
#: Alphabets in which ordinary text is measured, without regard to case.
ENCODINGS = (DIGITS, LOWER, DIGITS + "abcdef", SYMBOLS)
#: Share of symbols in ordinary text that follow no rule, as in abbreviations.
UNRULY = 0.05
#: Matches gathered in one array. Appending to a longer one would copy it every time.
CHUNK = 500
REPLACEMENT = "[secret]"
SPANS = "array<struct<start:int,place:int,end:int,kind:string,match:string>>"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def gather(items: Column, out_type: str, step: Callable[[Column, Column], Column]) -> Column:
    """Run ``step`` over the items, with ``at`` as the place reached in the text and
    ``out`` as the results so far, and return all results. Takes time in proportion
    to the items."""
    nothing = F.array().cast(out_type)

    def over_chunks(items: Column) -> Column:
        def add(done: Column, first: Column) -> Column:
            start = F.struct(done["at"].alias("at"), nothing.alias("out"))
            both = lambda new: F.struct(new["at"].alias("at"), F.concat(done["out"], F.array(new["out"])).alias("out"))
            return F.aggregate(F.slice(items, first, CHUNK), start, step, both)

        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{out_type}>").alias("out"))
        return F.aggregate(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(CHUNK)), start, add, lambda done: F.flatten(done["out"]))

    return once(items, over_chunks)


def spans(text: Column, pattern: str, kind: str, shortest: int = 0) -> Column:
    """Leftmost non-overlapping matches with their place in the text, in code
    points; with ``shortest``, only those whose second group is that long."""
    pieces, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if shortest else found

    def step(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["piece"])
        end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
        one = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("place"), end.alias("end"), F.lit(kind).alias("kind"), part["match"].alias("match"))
        keep = part["match"].isNotNull() & (F.length(part["value"]) >= shortest)
        return F.struct(end.alias("at"), F.when(keep, F.concat(done["out"], F.array(one).cast(SPANS))).otherwise(done["out"]).alias("out"))

    parts = F.transform(F.arrays_zip(pieces, found, values), lambda p: p.cast("struct<piece:string,match:string,value:string>"))
    return F.when(text.rlike(pattern), gather(parts, SPANS, step)).otherwise(F.array().cast(SPANS))


def alphabet(token: Column) -> Column:
    """The symbols that the token's encoding uses: hexadecimal digits, or all
    letters of the cases it has and all digits if it has any. Marks between symbols
    occur in encodings that use them all; hyphens also part the groups of serial
    numbers, which have digits."""
    marked, token = token.rlike("[+/_]|^[^0-9]*-[^0-9]*$"), F.regexp_replace(token, MARKS, "")
    kinds = [F.when(token.rlike(f"[{c[0]}-{c[-1]}]"), c).otherwise("") for c in (UPPER, LOWER, DIGITS)]
    return (F.when(token.rlike("^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$"), DIGITS + LOWER[:6])
            .when(token.rlike("^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$"), DIGITS + UPPER[:6])
            .when(marked, UPPER + LOWER + DIGITS).otherwise(F.concat(*kinds)))


def most_uneven(freedom: Column) -> Column:
    """The chi-squared value that random symbols exceed once in a thousand times,
    by Wilson and Hilferty's approximation."""
    return freedom * F.pow(1 - 2 / (9 * freedom) + 3.09 * F.sqrt(2 / (9 * freedom)), F.lit(3.0))


def kinds_by_chance(token: Column, letters: Column) -> Column:
    """Whether capitals, small letters and digits have the shares they have in the alphabet."""
    count = lambda text, others: F.length(F.regexp_replace(text, others, "")).cast("double")
    uneven, kinds = F.lit(0.0), F.lit(0)
    for others in ("[^A-Z]+", "[^a-z]+", "[^0-9]+"):
        usual = count(token, "[^A-Za-z0-9]+") * count(letters, others) / F.length(letters)
        uneven += F.when(usual > 0, F.pow(count(token, others) - usual, F.lit(2.0)) / usual).otherwise(0.0)
        kinds += (usual > 0).cast("int")
    return (kinds < 2) | (uneven <= most_uneven(F.greatest(kinds - 1, F.lit(1))))


def total_of(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def drawn_by_chance(symbols: Column, size: Column) -> Column:
    """Whether symbols from an alphabet of that size pass the three tests. Random
    ones fail about twice in a thousand times."""
    n = F.size(symbols).cast("double")
    counts = F.transform(F.array_distinct(symbols), lambda s: F.size(F.filter(symbols, lambda x: x == s)).cast("double"))
    uneven = total_of(F.transform(counts, lambda c: c * c)) * size / n - n
    high = lambda x: (x * 2 >= size).cast("double")
    before, after = F.slice(symbols, 1, F.size(symbols) - 1), F.slice(symbols, 2, F.size(symbols) - 1)
    ups = total_of(F.transform(symbols, high))
    changes = total_of(F.zip_with(before, after, lambda x, y: F.abs(high(x) - high(y))))
    usual = 2 * ups * (n - ups) / n
    runs = (changes - usual) * (changes - usual) / F.greatest(usual * (usual - 1) / (n - 1), F.lit(0.5))
    # From plain sums: a mean inside the lambdas would be worked out again for every symbol.
    total, squares = total_of(F.transform(symbols, lambda x: x.cast("double"))), total_of(F.transform(symbols, lambda x: (x * x).cast("double")))
    ends = (F.get(symbols, F.lit(0)) + F.element_at(symbols, -1)).cast("double")
    products = total_of(F.zip_with(before, after, lambda x, y: (x * y).cast("double")))
    mean = total / n
    along = products - mean * (2 * total - ends) + (n - 1) * mean * mean
    correlation = along / F.greatest(squares - total * mean, F.lit(1e-9))
    # Order is judged apart, as it would be lost among the many symbols' deviations.
    return (uneven <= most_uneven(size - 1)) & (runs + n * correlation * correlation <= MOST_ORDER)


def ordinary_pairs(docs: DataFrame) -> np.ndarray:
    """How often each symbol follows another in the documents, blanks and marks
    left out. The long tokens, which are to be tested, do not count."""
    plain = F.lower(F.regexp_replace(F.col("text").cast("string"), f"{TOKEN}|[^A-Za-z0-9]+", ""))
    blocks = docs.select(F.explode(F.regexp_extract_all(plain, F.lit(".{1,10000}"), F.lit(0))).alias("block"))
    pairs = blocks.select(F.explode(F.regexp_extract_all("block", F.lit("(?=(..))"), F.lit(1))).alias("pair"))
    counts = np.zeros((len(SYMBOLS), len(SYMBOLS)))
    for pair, n in pairs.groupBy("pair").count().collect():
        counts[SYMBOLS.index(pair[0]), SYMBOLS.index(pair[1])] += n
    return counts


def pair_evidence(counts: np.ndarray) -> Column:
    """For each encoding and pair of symbols, the logarithm of how much likelier
    the second one is to follow by chance than in ordinary text."""
    evidence = np.zeros((len(ENCODINGS), *counts.shape))
    for table_of, letters in zip(evidence, ENCODINGS, strict=True):
        inside = np.ix_(*[[SYMBOLS.index(c) for c in letters]] * 2)
        seen = counts[inside]
        usual = (seen.sum(axis=0) + 1) / (seen.sum() + len(letters))
        follows = (seen + 20 * usual) / (seen.sum(axis=1, keepdims=True) + 20)
        table_of[inside] = -np.log((1 - UNRULY) * follows * len(letters) + UNRULY)
    # One constant, as thousands of single numbers would slow down planning.
    return F.split(F.lit(",".join(f"{x:.3f}" for x in evidence.ravel())), ",").cast("array<double>")


def tested_tokens(text: Column, pairs: Column) -> Column:
    """Every long token with its place and the evidence against ordinary text: the
    logarithm of how much likelier random symbols are, 0 if they are not random."""
    plain = lambda t: F.regexp_replace(t["match"], MARKS, "")
    tokens = F.transform(spans(text, TOKEN, "random"), lambda t: F.struct(t.alias("span"), plain(t).alias("plain")))
    tokens = F.transform(tokens, lambda t: F.struct(t["span"].alias("span"), t["plain"].alias("plain"), alphabet(t["span"]["match"]).alias("letters")))
    encoding = lambda t: (F.when(t.rlike("^[0-9]+$"), 0).when(t.rlike("^[A-Za-z]+$"), 1).when(t.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 2).otherwise(3))
    places = lambda t, letters: F.transform(F.split(t, ""), lambda c: F.instr(letters, c) - 1)
    # Two symbols are the least that can follow each other.
    symbols = F.transform(F.filter(tokens, lambda t: F.length(t["plain"]) > 1), lambda t: F.struct(
        t["span"].alias("span"), F.length(t["letters"]).alias("size"), kinds_by_chance(t["plain"], t["letters"]).alias("mixed"), (encoding(t["plain"]) * len(SYMBOLS) ** 2).alias("first"),
        places(t["plain"], t["letters"]).alias("symbols"), places(F.lower(t["plain"]), F.lit(SYMBOLS)).alias("folded")))

    def against_text(t: Column) -> Column:
        before, after = F.slice(t["folded"], 1, F.size(t["folded"]) - 1), F.slice(t["folded"], 2, F.size(t["folded"]) - 1)
        found = total_of(F.zip_with(before, after, lambda x, y: F.get(pairs, t["first"] + x * len(SYMBOLS) + y)))
        return F.when(t["mixed"] & drawn_by_chance(t["symbols"], t["size"]), F.greatest(found, F.lit(0.0))).otherwise(0.0)

    return F.transform(symbols, lambda t: F.struct(t["span"].alias("span"), against_text(t).alias("evidence")))


def least_evidence(docs: DataFrame, pairs: Column) -> float:
    """The evidence from which tokens count as random by the Benjamini-Hochberg
    rule over all tokens of the corpus."""
    tokens = docs.select(F.inline(tested_tokens(F.col("text").cast("string"), pairs)))
    steps = F.floor(F.least("evidence", F.lit(100.0)) * 10).alias("step")
    counts = sorted(tokens.groupBy(steps).count().collect(), reverse=True)
    total, seen, least = sum(n for _, n in counts), 0, math.inf
    for step, n in counts:
        seen += n
        if total * math.exp(-step / 10) <= FALSE_SHARE * seen:
            least = step / 10
    return least


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``: every span found in ``text``, by start and then kind.

    Each is (start, place, end, kind, match) with code-point offsets, end
    exclusive. ``random`` spans are left out where they overlap another kind.
    Null or empty text has none; a column named ``secrets`` is replaced.
    """
    pairs = pair_evidence(ordinary_pairs(docs))
    least = least_evidence(docs, pairs)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    known = F.concat(spans(text, ASSIGN, "assign", SHORTEST_VALUE), spans(text, ACCESS, "access"), spans(text, HEX, "hex"))
    random = F.filter(tested_tokens(text, pairs), lambda t: t["evidence"] >= least)
    apart = lambda t: ~F.exists("secrets.known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"]))
    found = docs.withColumn("secrets", F.struct(known.alias("known"), F.transform(random, lambda t: t["span"]).alias("random")))
    return found.withColumn("secrets", F.sort_array(F.concat("secrets.known", F.filter("secrets.random", apart))))


def listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """Replace every secret in ``text`` by ``[secret]``; other texts stay as they are."""
    text, found = F.col("text"), find_secrets(docs)

    def mask_chunk(done: Column, first: Column) -> Column:
        """Mask some secrets in the part of the text that holds them. A substring is
        looked up from the start, so taking each from the whole text would be slow."""
        chunk = F.slice("secrets", first, CHUNK)
        end = F.greatest(done["at"], F.array_max(F.transform(chunk, lambda s: s["end"])))

        def mask(part: Column) -> Column:
            def step(inner: Column, s: Column) -> Column:
                gap = F.substring(part, inner["at"] - done["at"] + 1, s["start"] - inner["at"])
                masked = F.when(s["start"] >= inner["at"], F.array(gap, F.lit(REPLACEMENT))).otherwise(F.array().cast("array<string>"))
                return F.struct(F.greatest(inner["at"], s["end"]).alias("at"), F.concat(inner["out"], masked).alias("out"))

            start = F.struct(done["at"].alias("at"), F.array().cast("array<string>").alias("out"))
            return F.aggregate(chunk, start, step, lambda new: F.struct(new["at"].alias("at"), F.concat(done["out"], F.array(F.array_join(new["out"], ""))).alias("out")))

        return once(F.substring(text, done["at"] + 1, end - done["at"]), mask)

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    chunks = F.sequence(F.lit(1), F.greatest(F.size("secrets"), F.lit(1)), F.lit(CHUNK))
    whole = F.aggregate(chunks, start, mask_chunk, lambda done: F.concat(F.array_join(done["out"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    return found.withColumn("text", F.when(F.size("secrets") > 0, whole).otherwise(text)).drop("secrets")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each known form, a digest of those,
    and the places of all."""
    found = find_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
