"""Removal of lines that an earlier line resembles, as an exact set-similarity join.

A line is the set of its words. Words are ordered from rare to frequent, and two
lines can only reach the similarity if they share one of their first few words.
These prefixes are joined; the sizes of the sets and the places of the shared
word rule out most pairs, and the rest are compared on their full sets.

Words are counted over all lines, in groups that a hash deals them to. So the
counts have a fixed size whatever the vocabulary, and a frequent word makes its
whole group frequent. The order only decides how few pairs are compared; any
order finds the same repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.workspace import Workspace, sent_if_small

#: Jaccard similarity from which lines are repeats, in hundredths.
SIMILARITY = 75
#: Words of a line by which it first looks for an earlier one; any number finds the same repeats.
#: They are spread over its prefix: the rarest may be its own, while a large group of variants shares the less rare ones.
SPREAD = 4
#: Words are counted in two to the power of this many groups.
GROUP_BITS = 20
#: Lines of this many words and more have a second sketch: one of 64 bits can't tell them apart.
LONG_LINE = 48
#: Lines of this many words and more have two sketches besides, for the same reason.
VERY_LONG_LINE = 112
#: With so many earlier lines that hold one of these words is a line compared first; any number finds the same repeats.
LEADERS = 8
#: What is known of a set without its words.
FACTS = ("size", "bits", "odd", "upper_even", "upper_odd")
#: Stands for a missing id: the smallest of all.
MISSING = -(2**63)


def _word_group(word_hash: Column) -> Column:
    return F.shiftrightunsigned(word_hash, 64 - GROUP_BITS).cast("int")


def _frequencies(work: Workspace, texts: DataFrame) -> Column:
    """For each group of words a small number: how often they occur, as a power of two.

    They are read from a table of one row. As a constant, they would be spelt out in every plan that the driver keeps.
    """
    words = texts.select(F.explode(F.split(F.replace("text", F.lit("\n"), F.lit(" ")), " ")).alias("word")).where("word != ''")
    counts = words.groupBy(_word_group(F.xxhash64("word")).alias("id")).count()
    level = F.when(F.col("count") > 0, F.length(F.bin("count"))).otherwise(0)
    levels = texts.sparkSession.range(1 << GROUP_BITS).join(counts, "id", "left").select(F.struct("id", level.cast("byte").alias("level")).alias("group"))
    in_order = F.array_sort(F.collect_list("group"))["level"]
    return work.keep(levels.agg(in_order.alias("levels"))).scalar()


def _split_lines(texts: DataFrame) -> DataFrame:
    """``(doc_id, line, text)``: every line by its number."""
    return texts.select("doc_id", F.posexplode_outer(F.split("text", "\n")).alias("line", "text"))


def _words(frequencies: Column) -> Column:
    """The distinct words of ``text`` as 64-bit names, rare ones first."""

    def name(word: Column) -> Column:
        word_hash = F.xxhash64(word)
        return F.shiftleft(F.get(frequencies, _word_group(word_hash)).cast("long"), 57) + F.shiftrightunsigned(word_hash, 7)

    return F.sort_array(F.array_distinct(F.transform(F.array_remove(F.split("text", " "), ""), name)))


def _parity(words: Column | str) -> Column:
    """A 64-bit sketch of a set. Sets that differ in ``n`` words differ in at most ``n`` bits."""
    one = lambda w: F.call_function("shiftleft", F.lit(1).cast("long"), w.bitwiseAND(63).cast("int"))
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(one(w)))


def _fine_parities(words: str) -> list[Column]:
    """Four sketches, each of a quarter of the words: as :func:`_parity`, but four times as sharp."""
    quarter = lambda i: F.filter(words, lambda w: F.shiftright(w, 6).bitwiseAND(3) == i)
    return [_parity(quarter(i)).alias(f"bits{i}") for i in range(4)]


def _differ_at_least(*sketches: str) -> Column:
    return sum((F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in sketches), F.lit(0))


def _odd_parity(words: str, size: Column) -> Column:
    """For long lines, the sketch of about half their words. The rest of :func:`_parity` is that of the other half."""
    return F.when(size >= LONG_LINE, _parity(F.filter(words, lambda w: F.shiftright(w, 6).bitwiseAND(1) == 1)))


def _bits_apart() -> Column:
    """In how many bits the sketches of two lines differ: both halves apart if both lines are long."""
    whole, odd = (F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b")) for c in ("bits", "odd"))
    return F.coalesce(F.bit_count(odd) + F.bit_count(whole.bitwiseXOR(odd)), F.bit_count(whole))


def _quarter_parities(words: str, size: Column) -> list[Column]:
    """For very long lines, sketches of half the words in each half that :func:`_odd_parity` makes."""
    quarter = lambda i: F.when(size >= VERY_LONG_LINE, _parity(F.filter(words, lambda w: F.shiftright(w, 6).bitwiseAND(3) == i)))
    return [quarter(2).alias("upper_even"), quarter(3).alias("upper_odd")]


def _quarter_bits_apart() -> Column:
    """As :func:`_bits_apart`, but by all four quarters; 0 unless both lines are very long."""
    whole, odd, upper_even, upper_odd = (F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b")) for c in FACTS[1:])
    quarters = (upper_even, upper_odd, odd.bitwiseXOR(upper_odd), whole.bitwiseXOR(odd).bitwiseXOR(upper_even))
    return F.coalesce(sum((F.bit_count(q) for q in quarters), F.lit(0)), F.lit(0))


def _sided(frame: DataFrame, side: str, *shared: str) -> DataFrame:
    return frame.select(*(F.col(c) if c in shared else F.col(c).alias(f"{c}_{side}") for c in frame.columns))


def _place(rank: str) -> Column:
    """Where a set stands in the order of first lines: the rank of one that is known to be a repeat is given as its complement, below 0."""
    return F.when(F.col(rank) < 0, F.bitwise_not(rank)).otherwise(F.col(rank))


def _sharing(one: DataFrame, other: DataFrame, similarity: int) -> DataFrame:
    """Pairs of a set ``a`` of ``one`` and ``b`` of ``other`` that share a word and may be similar enough."""
    total = F.col("size_a") + F.col("size_b")
    near_in_size = 100 * F.least("size_a", "size_b") >= similarity * F.greatest("size_a", "size_b")
    shared_at_most = F.least(F.col("size_a") - F.col("at_a"), F.col("size_b") - F.col("at_b"))
    differ_at_most = (100 - similarity) * total
    possible = ((100 + similarity) * shared_at_most >= similarity * total) & ((100 + similarity) * _bits_apart() <= differ_at_most)
    possible = possible & ((100 + similarity) * _quarter_bits_apart() <= differ_at_most)
    return _sided(other, "b", "word").join(_sided(one, "a", "word"), "word").where(near_in_size & possible)


def _candidates(earlier: DataFrame, later: DataFrame, similarity: int) -> DataFrame:
    """Pairs ``(rank_a, rank_b)`` of :func:`_sharing` with ``a`` first. A set that is known to be a repeat is never ``b``."""
    # Without ``greatest``, Spark would look for missing ranks on one side only and could not reuse the other side's shuffle.
    pairs = _sharing(earlier, later, similarity).where(_place("rank_a") < F.greatest("rank_b", F.lit(-1)))
    return pairs.select(_place("rank_a").alias("rank_a"), "rank_b")


def _all_candidates(tokens: DataFrame, similarity: int) -> DataFrame:
    """All pairs ``(rank_a, rank_b)`` of sets that may be similar enough, by the words of their prefixes.

    The first word that two similar sets share stands among the very first of the
    smaller set, since the larger one has room for fewer words of its own. So the
    later and more frequent words of a prefix are never compared with each other.
    """
    very_first = (100 + similarity) * F.col("at") <= (100 - similarity) * F.col("size")
    first, rest = tokens.where(very_first), tokens.where(~very_first)
    a, b = _place("rank_a"), _place("rank_b")
    mixed = _sharing(first, rest, similarity).where((a < F.col("rank_b")) | (b < F.col("rank_a")))
    mixed = mixed.select(F.least(a, b).alias("rank_a"), F.greatest(a, b).alias("rank_b"))
    return _candidates(first, first, similarity).union(mixed).distinct()


def _full_sets(work: Workspace, texts: DataFrame, frequencies: Column, firsts: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(rank, doc_id, line, words, size)`` and fine sketches of every set in the pairs, written."""
    wanted = firsts.join(pairs.select(F.explode(F.array("rank_a", "rank_b")).alias("rank")).distinct(), "rank", "left_semi")
    wanted = work.keep(wanted.select("rank", "set", "first.doc_id", "first.line"))
    holders = texts.join(sent_if_small(work.keep(wanted.select("doc_id").distinct())), "doc_id", "left_semi")
    # Lines are chosen by number before their words are taken. Rows that share an id may differ in that line, so the set decides.
    lines = _split_lines(holders).join(sent_if_small(wanted), ["doc_id", "line"])
    sets = lines.withColumn("levels", frequencies).withColumn("words", _words(F.col("levels"))).where(F.xxhash64("words") == F.col("set"))
    full = work.keep(sets.select("rank", "doc_id", "line", "words", F.size("words").alias("size"), *_fine_parities("words")).dropDuplicates(["rank"]))
    work.drop(wanted)
    return full


def _confirmed(work: Workspace, pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """``(rank)``: every ``b`` of the pairs whose full set is similar enough to that of an earlier ``a``, written."""
    sketches = sent_if_small(sets.drop("words"))
    total = F.col("size_a") + F.col("size_b")
    likely = pairs.join(_sided(sketches, "a"), "rank_a").join(_sided(sketches, "b"), "rank_b")
    likely = likely.where((100 + similarity) * _differ_at_least("bits0", "bits1", "bits2", "bits3") <= (100 - similarity) * total)
    likely = likely.where(F.struct("doc_id_a", "line_a") < F.struct("doc_id_b", "line_b")).select("rank_a", "rank_b")
    words = sets.select("rank", "words")
    both = likely.join(_sided(words, "a"), "rank_a").join(_sided(words, "b"), "rank_b")
    shared = F.size(F.array_intersect("words_a", "words_b"))
    alike = 100 * shared >= similarity * (F.size("words_a") + F.size("words_b") - shared)
    return work.keep(both.where(alike).select(F.col("rank_b").alias("rank")).distinct())


def repeated_lines(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``(doc_id, lines)``: the numbers, from 0, of a document's lines that resemble an earlier line.

    Earlier is in a document of smaller ``doc_id``, or before in the same text.
    Lines end at ``\\n`` and are judged on the input; words are parted by spaces.
    Lines without a word never match. A missing text is empty; a missing id
    counts as the smallest. Repeated rows don't cost each other anything.
    Documents without such lines have no row.

    A line is a repeat as soon as one earlier line resembles it. So each line is
    first compared with a few early lines that hold some of its rarer words, which
    settles nearly all of a large group of variants at a cost that grows with
    their number. Only lines still open are then joined with all earlier ones.
    """
    work = Workspace(docs.sparkSession, "lines")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(MISSING)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    frequencies = _frequencies(work, texts)
    size = F.size("words")
    prefix = F.slice("words", F.lit(1), size - F.ceil(size * similarity / 100).cast("int") + 1)
    # Half of a word's name is enough to find candidates and makes the joined rows shorter.
    prefix = F.transform(prefix, lambda name: F.shiftright(name, 32).cast("int"))
    known = _split_lines(texts).withColumn("levels", frequencies).withColumn("words", _words(F.col("levels"))).select("doc_id", "line", F.xxhash64("words").alias("set"), size.alias("size"), prefix.alias("prefix"), _parity("words").alias("bits"), _odd_parity("words", size).alias("odd"), *_quarter_parities("words", size))
    known = work.keep(known).where("size > 0")
    place = F.struct("doc_id", "line")
    firsts = known.groupBy("set").agg(F.min(place).alias("first"), F.count("*").alias("n"), *(F.any_value(c).alias(c) for c in ("prefix", *FACTS)))
    # One number that names a set and says where it stands in the order of first lines keeps the joined rows short.
    firsts = work.keep(firsts.orderBy("first").withColumn("rank", F.monotonically_increasing_id()))

    tokens = lambda sets, words: sets.select("rank", *FACTS, F.posexplode(words).alias("at", "word"))
    spread = tokens(firsts, F.col("prefix")).where(F.col("at") % F.ceil((F.col("size") * (100 - similarity) / 100 + 1) / SPREAD) == 0).repartition("word")
    # Lines with a word are dealt to a few groups, and the earliest of each group leads.
    leaders = spread.groupBy("word", F.pmod("rank", F.lit(LEADERS)).alias("group")).agg(*(F.min_by(c, "rank").alias(c) for c in (*FACTS, "at")), F.min("rank").alias("rank")).drop("group")
    pairs = work.keep(_candidates(leaders, spread, similarity).distinct())
    sets = _full_sets(work, texts, frequencies, firsts, pairs)
    settled = _confirmed(work, pairs, sets, similarity)
    for table in (pairs, sets):
        work.drop(table)
    marked = firsts.join(sent_if_small(settled.withColumn("settled", F.lit(True))), "rank", "left")
    marked = marked.withColumn("rank", F.when(F.col("settled"), F.bitwise_not("rank")).otherwise(F.col("rank")))
    pairs = work.keep(_all_candidates(tokens(marked, F.col("prefix")), similarity))
    sets = _full_sets(work, texts, frequencies, firsts, pairs)
    # A few pairs of each line settle most lines that have many; only the others need all of theirs.
    few = pairs.groupBy("rank_b", F.pmod("rank_a", F.lit(LEADERS)).alias("group")).agg(F.min("rank_a").alias("rank_a")).drop("group")
    soon = _confirmed(work, few, sets, similarity)
    late = _confirmed(work, pairs.join(sent_if_small(soon).withColumnRenamed("rank", "rank_b"), "rank_b", "left_anti"), sets, similarity)
    settled = settled.union(soon).union(late).withColumn("settled", F.lit(True))
    for table in (pairs, sets):
        work.drop(table)

    repeated = firsts.select("rank", "set", "first", "n").join(settled, "rank", "left").where("settled or n > 1").drop("rank")
    repeats = known.select("set", "doc_id", "line").join(repeated, "set").where(F.col("settled").isNotNull() | (place > F.col("first")))
    return repeats.groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("lines"))


def count_repeated_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_repeated, lines)`` of every document that repeats earlier lines."""
    real = F.when(F.col("doc_id") != MISSING, F.col("doc_id"))
    return repeated_lines(docs).select(real.alias("doc_id"), F.size("lines").cast("long").alias("n_repeated"), "lines")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with all their columns, and ``text`` without the lines that resemble an earlier one."""
    gone = repeated_lines(docs).toDF("_doc", "_lines")
    # Takes the lines left by their numbers, so that a text of very many lines costs no more than its length.
    left = F.array_except(F.sequence(F.lit(0), F.size(F.split("text", "\n")) - 1), "_lines")
    kept = F.transform(F.array(F.split("text", "\n")), lambda lines: F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n"))
    joined = docs.join(gone, F.coalesce(F.col("doc_id").cast("long"), F.lit(MISSING)) == F.col("_doc"), "left")
    text = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(kept[0])
    return joined.withColumn("text", text).drop("_doc", "_lines")
