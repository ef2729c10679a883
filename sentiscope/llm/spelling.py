"""Words of a corpus that are one letter away from a far more frequent word, found by walking a distributed trie."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .groups import written

#: Runs of these characters are words.
LETTERS = r"[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words up to this length are found level by level; the few longer ones by one join over all their levels at once.
WALKED_LENGTH = 32
#: A word's form is at least so many times as frequent as the word.
RATIO = 10


def word_counts(docs: DataFrame, text_column: str = "text", least_length: int = 7, least_count: int = 2) -> DataFrame:
    """The words of all texts with their number of occurrences: word, n. Only A to Z are lower-cased.

    Words are summed within each task before they are shuffled, so a frequent word is no hot key. Null texts have none.
    """
    words = F.regexp_extract_all(F.translate(text_column, _UPPER, _LOWER), F.lit(f"({LETTERS})"), 1)
    counts = docs.select(F.explode(words).alias("word")).where(F.length("word") >= least_length)
    return counts.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def _node(letters: Column, size: Column) -> Column:
    """The trie node that a beginning leads to. Each reading direction and each word length has a trie of its own."""
    return F.xxhash64("reads", size, letters)


def _mark(rest: str) -> Column:
    """One of 64 bits, for the letters still to come (an SQL expression)."""
    return F.expr(f"shiftleft(1L, cast(pmod(xxhash64({rest}), 64) as int))")


def _edges(strings: DataFrame, depth: int) -> DataFrame:
    """The tries' edges from one depth on: node, letter ('' where a word ends), how many words lie below, and the marks of
    what follows in them.

    A walk reaches this depth only in words at most twice as long, so longer ones are left out.
    """
    here = strings.where(F.length("s").between(depth, 2 * depth + 3))
    below = here.select(_node(F.substring("s", 1, depth), F.length("s")).alias("node"),
                        F.substring("s", depth + 1, 1).alias("letter"), _mark(f"substring(s, {depth + 2})").alias("mark"))
    return below.groupBy("node", "letter").agg(F.count(F.lit(1)).alias("words"), F.bit_or("mark").alias("marks"))


def _read_both_ways(word: str) -> Column:
    return F.explode(F.array(F.struct(F.lit(True).alias("reads"), F.col(word).alias("s")),
                             F.struct(F.lit(False).alias("reads"), F.reverse(word).alias("s")))).alias("x")


def _walked(words: DataFrame) -> DataFrame:
    """Pairs (s, near) of words, each pair once or twice, in one of its two orders; reads says whether both are read forwards.

    A state says how many letters of a word are read, to which beginning of another word they led, and whether an edit was
    made. All states of one depth are joined with the tries' edges of that depth and become those of the next. The other
    word is as long, and then its letter where the two first differ is the greater one, or it has one letter more there. One
    edit leaves the first or the second half of a word as it is, so walks begin in its middle, once forwards and once
    backwards, where few other words are left. A state ends if no word below has its other letters (by their marks), or
    if only its own word is below.
    """
    middle = F.when(F.col("reads"), F.floor(F.length("s") / 2)).otherwise(F.ceil(F.length("s") / 2)).cast("int")
    strings = written(words.select(_read_both_ways("word")).select("x.*").withColumn("middle", middle), "spelling-strings")
    least, last, most = strings.agg(F.min("middle"), F.max("middle"), F.max(F.length("s"))).first()
    if least is None:
        return strings.select("s", "reads", F.col("s").alias("near"))
    states, found = None, []
    for depth in range(least, most + 2):
        begin = strings.where(F.col("middle") == depth).select(
            "s", "reads", F.lit(depth).alias("read"), F.substring("s", 1, depth).alias("near"), F.lit(False).alias("edited"),
            F.explode(F.array(F.lit(0), F.lit(1))).alias("longer"))
        states = begin if states is None else states.unionByName(begin)
        at = states.withColumn("node", _node(F.col("near"), F.length("s") + F.col("longer"))).join(
            _edges(strings, depth), "node")
        at = at.withColumn("next", F.expr("substring(s, read + 1, 1)"))
        same, ends = F.col("letter") == F.col("next"), F.col("letter") == ""
        edits = ~F.col("edited") & ~ends & F.when(F.col("longer") == 0, (F.col("letter") > F.col("next")) & (
            F.col("next") != "")).otherwise(~same)
        onward = at.withColumn("now_read", F.col("read") + F.when(edits, 1 - F.col("longer")).otherwise(1)).withColumn(
            "fits", F.col("marks").bitwiseAND(_mark("substring(s, now_read + 1)")) != 0)
        whole = ends & F.col("edited") & (F.col("read") == F.length("s"))
        follows = same & ~ends & F.when(F.col("edited"), F.col("fits")).otherwise(
            (F.col("longer") != 0) | (F.col("words") > 1))
        changes = edits & F.col("fits")
        onward = written(onward.where(whole | follows | changes).select(
            "s", "reads", F.col("now_read").alias("read"), F.concat("near", "letter").alias("near"),
            (F.col("edited") | edits).alias("edited"), "longer", whole.alias("whole")), "spelling-states")
        found.append(onward.where("whole").select("s", "reads", "near"))
        states = onward.where("not whole").drop("whole")
        if depth >= last and states.isEmpty():
            break
    return reduce(DataFrame.unionAll, found)


def _long_pairs(words: DataFrame) -> DataFrame:
    """Near pairs (word, near) of long words: equal but for one letter at one place, or equal once one letter is gone."""
    places = F.explode(F.expr("transform(sequence(1, length(word)), i -> struct(i as place, "
                              "xxhash64(left(word, i - 1), substring(word, i + 1)) as rest, "
                              "xxhash64(concat(left(word, i - 1), substring(word, i + 1))) as less))")).alias("x")
    without = words.select("word", places).select("word", "x.*")
    other = without.select(F.col("word").alias("near"), "place", "rest")
    replaced = without.join(other, ["place", "rest"]).where("word <> near").select("word", "near")
    shorter = words.select(F.col("word").alias("near"), F.xxhash64("word").alias("less"))
    deleted = without.select("word", "less").distinct().join(shorter, "less").select("word", "near")
    return replaced.unionAll(deleted).unionAll(deleted.select("near", "word"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (word, near) of distinct words that differ by one inserted, deleted or replaced code point, both ways.

    Words are the strings of column word, each once; null ones take no part.
    """
    words = words.select("word").where("word is not null")
    usual = words.where(F.length("word") <= WALKED_LENGTH)
    def forwards(word: str) -> Column:
        return F.when(F.col("reads"), F.col(word)).otherwise(F.reverse(word)).alias(word)

    walked = _walked(usual).select(forwards("s").alias("word"), forwards("near"))
    walked = walked.select(F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col(
        "word").alias("near")))).alias("x")).select("x.*")
    return walked.unionAll(_long_pairs(words.where(F.length("word") >= WALKED_LENGTH))).distinct()


def spelling_forms(counts: DataFrame, ratio: int = RATIO) -> DataFrame:
    """The usual spelling of each word: word, form, root, n, n_near, form_n.

    Takes distinct words with their counts (word, n). n_near is the number of near words. A word's form is its most
    frequent near word (ties: the smallest), if that is at least ratio times as frequent; else null. The root is the last
    word that is reached from form to form, or the word itself.
    """
    counts = written(counts.select("word", F.col("n").cast("long").alias("n")).where("word is not null"), "spelling-words")
    near = near_words(counts).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("x"))
    best = counts.join(best.select("word", "n_near", "x.near", (-F.col("x.less")).alias("near_n")), "word", "left")
    usual = F.col("near_n") >= ratio * F.col("n")
    found = written(best.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                F.when(usual, F.col("near")).alias("form"), F.when(usual, F.col("near_n")).alias("form_n")),
                    "spelling-forms")
    roots = _last_of_chains(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near",
                                                    "form_n")


def _last_of_chains(links: DataFrame) -> DataFrame:
    """Where each chain of links (word, root) ends; every round doubles the steps taken.

    Counts grow by the ratio with every step, so there are few rounds.
    """
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = written(links.join(onward, "root", "left"), "spelling-roots")
        links = longer.select("word", F.coalesce("further", "root").alias("root"))
        if longer.where("further is not null").isEmpty():
            return links
