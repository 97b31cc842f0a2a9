"""Document quality rules whose thresholds carry a guarantee: few good documents are rejected in any stratum.

Each rule rejects documents in which some share, such as that of symbols, is too
high. Its cutoff per stratum is learnt from labelled documents. The cutoffs of
all rules are lowered in one order of steps, and a step is admitted only while an
exact binomial test shows that all rules together reject no more than the
allowed share of good documents. The first failure ends the search, so the order
itself guards against the many cutoffs; only the strata divide the error rate.

That holds as long as the good documents that are tested have no part in the
order. It comes from the stratum's other documents: cutoffs go first where poor
documents are the largest part of what is rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.words import NOT_SPACE, find_words, mix, shingle_hashes, slices, span_hashes, utf8
from parcelscope.llm.workspace import Workspace, sent_if_small

SYMBOLS = "#*$%&|<>"
#: Fewest words of a document, and the largest percentage of its words that may stand in repeated three-word runs.
MIN_WORDS, MAX_REPEATED = 50, 50
#: Share of a stratum's good documents that all rules together may reject, and the chance that this is exceeded anywhere.
FALSE_REJECTION, ERROR = 0.02, 0.05
#: Cutoffs tried for each rule, evenly from 0 to 1.
LEVELS = 200
#: Where good documents are plenty, one in so many helps to order the cutoffs instead of testing them.
SCOUTS = 5
#: Documents without a poor one that are added to all that a cutoff rejects when cutoffs are ordered, so that one or two poor ones don't come first.
EVIDENCE = 10
#: Stands for the step of a level that no step rejects.
NEVER = 2**31 - 1

#: Rules by name: the count and what it is a share of.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "marks": ("n_marks", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repetition": ("n_repeat_words", "n_words"),
}

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals")


def _byte_set(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for c in chars]] = True
    return table


_SYMBOL = _byte_set(SYMBOLS)
_MARK = _byte_set("".join(c for c in map(chr, range(0x21, 0x7F)) if not c.isalnum() and c not in ".,"))
_CAPITAL = _byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_IN_LINE = ~_byte_set("\n")


def text_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The counts that the rules use, for each text."""
    n = len(offsets) - 1
    per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
    starts, ends, bounds = find_words(data, offsets, NOT_SPACE)
    text_of_word = np.repeat(np.arange(n), np.diff(bounds))

    runs = shingle_hashes(span_hashes(data, starts, ends), 3)
    at = np.flatnonzero(text_of_word[2:] == text_of_word[: len(runs)])
    order, same = _equal_neighbours(runs[at], text_of_word[at])
    repeated = np.zeros(len(starts), bool)
    for shift in range(3):
        repeated[at[order[1:][same]] + shift] = True
        repeated[at[order[:-1][same]] + shift] = True

    line_starts, line_ends, line_bounds = find_words(data, offsets, _IN_LINE)
    text_of_line = np.repeat(np.arange(n), np.diff(line_bounds))
    solid = np.concatenate([[0], np.cumsum(NOT_SPACE[data])])
    full = np.flatnonzero(solid[line_ends] > solid[line_starts])
    order, same = _equal_neighbours(span_hashes(data, line_starts[full], line_ends[full]), text_of_line[full])

    return {
        "n_words": np.diff(bounds),
        "word_chars": per_text(NOT_SPACE[data] & (data & 0xC0 != 0x80)),
        "n_symbols": per_text(_SYMBOL[data]),
        "n_dup_lines": np.bincount(text_of_line[full[order[1:][same]]], minlength=n),
        "n_repeat_words": np.diff(np.concatenate([[0], np.cumsum(repeated)])[bounds]),
        "n_marks": per_text(_MARK[data]),
        "n_capitals": per_text(_CAPITAL[data]),
    }


def _equal_neighbours(hashes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal values of a text together, and which of its neighbours are equal."""
    keys = mix(hashes + texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    return order, keys[order[1:]] == keys[order[:-1]]


def measure(docs: DataFrame, *keep: str) -> DataFrame:
    """The counts of every whole text beside ``doc_id`` and the columns named in ``keep``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            for a, b in slices(offsets):
                counts = text_counts(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(a, b - a) for c in batch.columns[1:]), *(pa.array(counts[c].astype(np.int64)) for c in _COUNTS)], [*batch.schema.names[1:], *_COUNTS]
                )

    rows = docs.select(F.col("text").cast("string").alias("text"), *("doc_id", *keep))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    return rows.mapInArrow(run, f"{kept}, " + ", ".join(f"{c} long" for c in _COUNTS))


def at_most(k: int, n: int, p: float) -> float:
    """The exact probability of at most ``k`` hits in ``n`` trials of chance ``p``."""
    if k >= n:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p))
    total, i = term, k
    while i and term > 1e-17 * total:
        term *= i * (1 - p) / ((n - i + 1) * p)
        total += term
        i -= 1
    return min(1.0, total)


def _order(rows: pd.DataFrame, risk: float, error: float) -> pd.DataFrame:
    """The step at which each level of each rule is first rejected in one stratum, and whether scouts are tested too.

    A rule's next cutoff is the one that adds most poor documents for each
    document rejected; on the way to it every level is a step of its own.
    """
    of = lambda part: [np.bincount(r["level"], r[part], LEVELS + 1)[:0:-1].cumsum() for r in (rows[rows["rule"] == rule] for rule in RULES)]
    poor, unknown, scouts, good = of("poor"), of("unknown"), of("scouts"), rows.loc[rows["rule"] == next(iter(RULES)), ["scouts", "good"]].to_numpy().sum()
    # Scouts are good documents that help with the order, where the others are plenty for the test.
    spare = at_most(0, int(good) // 2, risk) <= error
    every = [p + u + s * spare for p, u, s in zip(poor, unknown, scouts)]
    steps, at, step = np.full((len(RULES), LEVELS + 1), NEVER), [0] * len(RULES), 0
    while True:
        best = (0.0, 0, 0)
        for i in range(len(RULES)):
            p, e = (np.concatenate([[0], x[i]]) for x in (poor, every))
            worth = (p[at[i] + 1 :] - p[at[i]]) / (e[at[i] + 1 :] - e[at[i]] + EVIDENCE)
            if len(worth) and worth.max() > best[0]:
                best = (worth.max(), i, at[i] + 1 + int(worth.argmax()))
        if not best[0]:
            break
        _, i, to = best
        steps[i, LEVELS + 1 - np.arange(at[i] + 1, to + 1)] = np.arange(step, step + to - at[i])
        step, at[i] = step + to - at[i], to
    return pd.DataFrame({"stratum": rows["stratum"].iloc[:1], "spare": [spare], **{rule: [steps[i].tolist()] for i, rule in enumerate(RULES)}})


def _choose(rows: pd.DataFrame, risk: float, error: float) -> pd.DataFrame:
    """The last step to take in one stratum: of those admitted, the first with the most poor documents rejected beyond good ones."""
    rows = rows.sort_values("step")
    good, poor = rows["good"].cumsum().tolist(), rows["poor"].cumsum().tolist()
    last, best = -1, 0
    for step, k, hits in zip(rows["step"].tolist(), good, poor):
        if step == NEVER or at_most(k, good[-1], risk) > error:
            break
        if hits - k > best:
            last, best = step, hits - k
    return pd.DataFrame({"stratum": rows["stratum"].iloc[:1], "last": [last]})


def _level(rule: str) -> F.Column:
    part, whole = RULES[rule]
    return F.least(F.lit(LEVELS), F.floor(LEVELS * F.col(part) / F.greatest(F.col(whole), F.lit(1)))).cast("int")


def thresholds(measured: DataFrame, labels: DataFrame, false_rejection: float = FALSE_REJECTION, error: float = ERROR) -> DataFrame:
    """``(stratum, <rule>...)``: the admitted cutoff of each rule, in ``1 / LEVELS``; missing where none is.

    All labelled documents count. Only the number of documents at each level of
    each rule, and at each step, leaves a partition, whatever the size of a stratum.
    """
    work = Workspace(measured.sparkSession, "thresholds")
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    scout = F.crc32(F.col("doc_id").cast("string").cast("binary")) % SCOUTS == 0
    part = F.when(F.col("quality").isNull(), "unknown").when(F.col("quality") == 0, "poor").when(scout, "scouts").otherwise("good")
    rows = measured.where(~base_failed()).join(known, "doc_id", "left").select("stratum", part.alias("part"), *(_level(r).alias(r) for r in RULES))
    rows = work.keep(rows.groupBy("stratum", "part", *RULES).agg(F.count("*").alias("n")))
    count = lambda *parts: F.sum(F.when(F.col("part").isin(*parts), F.col("n")).otherwise(0))

    strata = max(1, measured.agg(F.count_distinct("stratum")).first()[0])
    chance = error / strata
    levels = rows.select("stratum", "part", "n", F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.col(r).alias("level")) for r in RULES))).alias("at"))
    counts = levels.groupBy("stratum", "at.rule", "at.level").agg(*(count(p).alias(p) for p in ("poor", "unknown", "scouts", "good")))
    schema = "stratum string, spare boolean, " + ", ".join(f"{r} array<int>" for r in RULES)
    orders = work.keep(counts.groupBy("stratum").applyInPandas(lambda rows: _order(rows, false_rejection, chance), schema))

    tested = rows.where("part <> 'unknown'").join(orders.select("stratum", "spare", *(F.col(r).alias(f"{r}_steps") for r in RULES)), "stratum")
    tested = tested.where("part <> 'scouts' or not spare").withColumn("step", F.least(*(F.get(f"{r}_steps", F.col(r)) for r in RULES)))
    steps = tested.groupBy("stratum", "step").agg(count("good", "scouts").alias("good"), count("poor").alias("poor"))
    chosen = steps.groupBy("stratum").applyInPandas(lambda rows: _choose(rows, false_rejection, chance), "stratum string, last int")
    lowest = lambda rule: F.array_min(F.filter(F.transform(rule, lambda step, level: F.when(step <= F.col("last"), level)), lambda level: level.isNotNull()))
    return orders.join(chosen, "stratum").select("stratum", *(lowest(r).alias(r) for r in RULES))


def base_failed() -> F.Column:
    """Too short, or mostly repetition."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Per row the counts of its whole text, ``base_failed`` and ``kept``.

    A missing text has no words and fails. Rows without a stratum form one of
    their own. A stratum with too few labelled documents to prove anything
    rejects no more than the base rules do. Repeated rows are judged alike.
    """
    work = Workspace(docs.sparkSession, "quality")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"))
    measured = work.keep(measure(rows, "stratum"))
    cutoffs = work.keep(thresholds(measured, labels))
    return measured.join(cutoffs, "stratum", "left").select("doc_id", *_COUNTS[:5], base_failed().alias("base_failed"), _accepted().alias("kept"), *_COUNTS[5:])


def _accepted() -> F.Column:
    """Whether a measured text passes the base rules and the cutoffs beside it."""
    rejected = F.lit(False)
    for rule in RULES:
        rejected |= F.coalesce(_level(rule) >= F.col(rule), F.lit(False))
    return ~base_failed() & ~rejected


def keep_good(docs: DataFrame, labels: DataFrame, number: str, stratum: str = "lang") -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with all their columns.

    ``docs`` are a written table in which ``number`` tells every row from the
    others, so that rows without an id, or with a shared one, are judged one by one.
    """
    work = Workspace(docs.sparkSession, "quality")
    name = F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum")
    measured = work.keep(measure(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", name, F.col(number).alias("number")), "stratum", "number"))
    cutoffs = work.keep(thresholds(measured, labels))
    rejected = work.keep(measured.join(sent_if_small(cutoffs), "stratum", "left").where(~_accepted()).select(F.col("number").alias(number)))
    return docs.join(sent_if_small(rejected), number, "left_anti").select(*docs.columns)
