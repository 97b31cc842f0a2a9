"""Secrets in text: known forms by pattern, and other random-looking strings by a battery of tests.

A candidate is a long string of letters, digits and the signs of common
encodings. Its encoding, and so its alphabet, is inferred from its characters.
Three tests ask whether it could be drawn at random from that alphabet: a
chi-squared test of even use, the number of runs of low and high characters, and
the correlation of each character with the next.

Short strings pass such tests by luck, and words of natural text can be long.
So the score is measured by what plain words of the string's length reach. A tail
fitted to the corpus's plain words says how rarely a word would score as low,
however few words there are, and the Benjamini-Hochberg rule limits the share of
false finds.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm.workspace import Workspace

_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Known forms in the order in which finds at one place are listed. Runs shorter than the least length never match.
FORMS = {"assign": _ASSIGN, "access": r"AKIA[A-Z0-9]{16,}()", "hex": r"[0-9a-f]{24,}()"}
#: Lengths are added up in blocks of this many matches.
BLOCK = 300
#: Fewest characters of an assigned value.
LEAST_VALUE = 6

_SIGN = "[A-Za-z0-9+/=_-]"
#: Words in lower case, with or without a capital, of the length of candidates.
PLAIN = rf"(?<!{_SIGN})[A-Za-z][a-z]{{11,}}+(?!{_SIGN})"
#: Strings of 12 signs or more. Only from 20 on are digits or capitals alone enough: shorter ones are card and phone numbers or words in capitals.
CANDIDATE = rf"(?<!{_SIGN})(?!(?:[A-Za-z][a-z]*+|[0-9]{{1,19}}+|[A-Z]{{1,19}}+)(?!{_SIGN})){_SIGN}{{12,}}()"
#: Expected share of false finds among the strings found by the tests.
FALSE_FINDS = 0.05
#: Lowest score told apart from 0.
LEAST_SCORE = 0.01
#: The tail of plain words in general, and for how many words it counts beside those of the corpus.
USUAL_TAIL, USUAL_WORDS = 0.15, 10
#: Probabilities are told apart in so many steps for each factor of e.
STEPS = 10

_HEX, _BASE32, _BASE62 = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_BASE64 = _BASE62 + "+/"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running_totals(numbers: Column, levels: int = 2) -> Column:
    """The sum of an array up to and with each element.

    Appending copies the list so far. So totals are taken in blocks, and where a
    block begins comes from the totals of the blocks: time grows with the length.
    """
    if levels == 1:
        none = F.array().cast("array<int>")
        append = lambda totals, n: F.array_append(totals, F.coalesce(F.get(totals, F.size(totals) - 1), F.lit(0)) + n)
        return F.aggregate(numbers, none, append)

    def shifted(blocks: Column) -> Column:
        sums = F.transform(blocks, lambda block: F.coalesce(F.get(block, F.size(block) - 1), F.lit(0)))
        begins = F.zip_with(_running_totals(sums, levels - 1), sums, lambda total, own: total - own)
        return F.flatten(F.zip_with(blocks, begins, lambda block, begin: F.transform(block, lambda n: n + begin)))

    firsts = lambda array: F.sequence(F.lit(1), F.greatest(F.size(array), F.lit(1)), F.lit(BLOCK))
    blocks = lambda array: F.transform(firsts(array), lambda first: _running_totals(F.slice(array, first, F.lit(BLOCK)), 1))
    return _with(numbers, lambda array: _with(blocks(array), shifted))


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` from left to right, as structs of start, end, match and the pattern's own group.

    Spark's pattern functions return strings without their places. So each match
    is taken with the text since the last one, and the lengths add up to places.
    """
    whole = F.lit(rf"(?s)(.*?)(?:({pattern})|\z)")
    part = lambda group: F.regexp_extract_all(text, whole, F.lit(group))
    pieces = F.zip_with(part(0), F.arrays_zip(part(2).alias("match"), part(3).alias("value")), lambda piece, m: F.struct(F.length(piece).alias("length"), m["match"].alias("match"), m["value"].alias("value")))

    def placed(pieces: Column) -> Column:
        ends = _running_totals(F.transform(pieces, lambda piece: piece["length"]))
        place = lambda piece, end: F.struct((end - F.length(piece["match"])).alias("start"), end.alias("end"), piece["match"].alias("match"), piece["value"].alias("value"))
        return F.filter(F.zip_with(pieces, ends, place), lambda m: m["match"] != "")

    none = F.array().cast("array<struct<start:int,end:int,match:string,value:string>>")
    return F.when(F.rlike(text, F.lit(pattern)), _with(pieces, placed)).otherwise(none)


def _unknown(found: DataFrame) -> DataFrame:
    """``(row, start, end, match)``: the long strings that overlap no known form."""
    known = F.transform(F.concat(*FORMS), lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.lit(None).cast("string").alias("match")))
    long = F.transform("long", lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), m["match"].alias("match")))
    spans = found.where(F.size("long") > 0).select("row", F.explode(F.concat(known, long)).alias("m")).select("row", "m.*").distinct()
    by_row = Window.partitionBy("row")
    if_known = lambda c: F.when(F.col("match").isNull(), F.col(c))
    spans = spans.withColumn("last_end", F.max(if_known("end")).over(by_row.orderBy("start")))
    spans = spans.withColumn("next_start", F.min(if_known("start")).over(by_row.orderBy(F.desc("start"))))
    free = (F.coalesce("last_end", F.lit(0)) <= F.col("start")) & (F.col("next_start").isNull() | (F.col("next_start") >= F.col("end")))
    return spans.where(F.col("match").isNotNull() & free).select("row", "start", "end", "match")


def _spans(kind: str, rank: int, found: Column) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def randomness(strings: DataFrame, value: str) -> DataFrame:
    """Adds ``score`` to rows with a string ``value``: how far the three tests find it from random.

    A string whose characters all lie in one half of the alphabet, as most words
    do, scores 1 or more at any length. Random strings score less the longer they are.
    """
    plain = F.rtrim(F.translate(F.translate(F.col(value), "-_", "+/"), "=", " "))
    is_all = lambda signs: F.rlike(plain, F.lit(f"^[{signs}]+$"))
    alphabet = F.when(is_all("0-9a-f"), _HEX).when(is_all("A-Z2-7"), _BASE32).when(is_all("0-9A-Za-z"), _BASE62).otherwise(_BASE64)
    n, size = F.col("n").cast("double"), F.length("alphabet").cast("double")
    middle = (size - 1) / 2
    sum_of = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    rows = strings.withColumn("plain", plain).withColumn("alphabet", alphabet)
    rows = rows.withColumn("codes", F.expr("transform(sequence(1, greatest(length(plain), 1)), i -> cast(instr(alphabet, substr(plain, i, 1)) - 1 as double))"))
    rows = rows.withColumn("n", F.size("codes"))
    squares = sum_of(F.transform(F.array_distinct("codes"), lambda c: F.pow(F.size(F.filter("codes", lambda x: x == c)).cast("double"), 2)))
    uneven = (size / n * squares - n - (size - 1)) / F.sqrt(2 * (size - 1))
    pairs = F.arrays_zip(F.slice("codes", F.lit(1), F.greatest(F.col("n") - 1, F.lit(0))).alias("a"), F.slice("codes", 2, F.col("n")).alias("b"))
    turns = sum_of(F.transform(pairs, lambda p: ((p["a"] > middle) != (p["b"] > middle)).cast("double")))
    runs = F.abs(turns - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    products = sum_of(F.transform(pairs, lambda p: (p["a"] - middle) * (p["b"] - middle)))
    serial = F.abs(products) / ((size * size - 1) / 12 * F.sqrt(n - 1))
    score = F.when(F.col("n") > 1, F.greatest(uneven, runs, serial, F.lit(0.0)) / F.sqrt(n - 1)).otherwise(F.lit(1.0))
    return rows.withColumn("score", score).drop("plain", "alphabet", "codes", "n")


def _tail(words: DataFrame) -> tuple[float, float]:
    """The median of the logarithms of the scores of ``words (match)``, and how far those below lie from it on average."""
    scores = randomness(words, "match").select(F.ln(F.greatest("score", F.lit(LEAST_SCORE))).alias("score"))
    levels = scores.groupBy(F.round("score", 2).alias("score")).count().orderBy("score").collect()
    half, middle = sum(r["count"] for r in levels) / 2, 0.0
    for r in levels:
        half -= r["count"]
        if half <= 0:
            middle = r["score"]
            break
    below = [(r["count"], middle - r["score"]) for r in levels if r["score"] < middle]
    return middle, (sum(n * gap for n, gap in below) + USUAL_WORDS * USUAL_TAIL) / (sum(n for n, _ in below) + USUAL_WORDS)


def _random_strings(candidates: DataFrame, words: DataFrame, work: Workspace, false_finds: float) -> DataFrame:
    """The candidates ``(row, start, end, match)`` that are too random for plain words."""
    middle, tail = _tail(words)
    # A word scores below the median with probability 1/2, and by each further ``tail`` e times less often.
    unlikely = F.greatest((middle - F.ln(F.greatest("score", F.lit(LEAST_SCORE)))) / tail + math.log(2), F.lit(0.0))
    scored = work.keep(randomness(candidates, "match").select("row", "start", "end", F.floor(STEPS * unlikely).cast("int").alias("level")))
    counts = sorted(((r["level"], r["count"]) for r in scored.groupBy("level").count().collect()), reverse=True)
    total, found, least = sum(n for _, n in counts), 0, None
    for level, n in counts:
        found += n
        if math.exp(-level / STEPS) * total <= false_finds * found:
            least = level
    return scored.where(F.col("level") >= F.lit(least)).select("row", "start", "end")


def find_secrets(docs: DataFrame, false_finds: float = FALSE_FINDS) -> DataFrame:
    """``(doc_id, assign, access, hex, random)`` per row: the spans of each kind, in characters, end exclusive.

    ``random`` has strings that no known form covers. A missing or empty text has
    no spans. Rows with the same id are joined by id and text, so each row keeps
    its own spans.
    """
    work = Workspace(docs.sparkSession, "secrets")
    text = F.coalesce(F.col("text"), F.lit(""))
    base = {kind: matches(text, pattern) for kind, pattern in FORMS.items()}
    base["assign"] = F.filter(base["assign"], lambda m: F.length(m["value"]) >= LEAST_VALUE)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row"), *(v.alias(k) for k, v in base.items()), matches(text, CANDIDATE).alias("long"), F.array_distinct(F.regexp_extract_all(text, F.lit(PLAIN), F.lit(0))).alias("words"))
    found = work.keep(rows)
    words = found.select(F.explode("words").alias("match")).distinct()
    strings = _random_strings(_unknown(found), words, work, false_finds).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("random"))
    return found.join(strings, "row", "left").select("doc_id", *FORMS, F.coalesce("random", F.array().cast("array<struct<start:int,end:int>>")).alias("random"))


def secret_digests(docs: DataFrame) -> DataFrame:
    """Number of finds of each known form, a SHA-256 of their spans, and all spans as ``kind:start:end``."""
    found = find_secrets(docs)
    base = F.concat(*(_spans(kind, rank, F.col(kind)) for rank, kind in enumerate(FORMS)))
    return found.select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in FORMS),
        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.concat(base, _spans("random", len(FORMS), F.col("random")))).alias("spans"),
    )
