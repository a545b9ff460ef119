"""Groups of spelling variants among the words of a corpus.

Two words are near if one inserted, deleted or replaced letter turns one into the other. Near words are found with
asymmetric chunks: the shorter word is cut into two disjoint chunks, each half as long as the word, and one edit leaves at
least one of them whole. The longer word gives its positional grams of that length. One edit moves a chunk by one place at
most, so of these grams only those can match that stand where a chunk stood or one place on, and only they are listed.

A common half (``...tion``) would bring very many words together. What is left of both words still differs by one edit, which
spares its first or its last letter, so that letter is joined on too. Every pair found is then verified.

A rare word's form is its most frequent near word. Following the forms leads to the root that all variants share.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.storage import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"


def words_of(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of letters in the texts of ``docs``, only A-Z in lower case. Null texts have none."""
    words = F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word")
    return docs.select("doc_id", words).withColumn("word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def _pieces(word: str, half: Column) -> Column:
    """Array of keys, one for each half of ``word`` with the first or last letter of what is left."""
    text, size = F.col(word), F.length(word)
    cut = lambda at, n: F.substring(text, at, n)
    first, last = cut(F.lit(1), half), cut(size - half + 1, half)
    return F.array(F.xxhash64(F.lit(1), first, cut(half + 1, F.lit(1))), F.xxhash64(F.lit(2), first, cut(size, F.lit(1))),
                   F.xxhash64(F.lit(3), last, cut(F.lit(1), F.lit(1))), F.xxhash64(F.lit(4), last, cut(size - half, F.lit(1))))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for all pairs of near words in ``words`` (word, n), in both directions.

    Words are distinct and have at least four letters.
    """
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.length("word").alias("length"),
                          F.explode(_pieces("word", F.floor(F.length("word") / 2).cast("int"))).alias("key"))
    lengths = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("length")
    grams = (words.select(F.col("word").alias("b"), F.col("n").alias("b_n"), lengths)
             .select("*", F.explode(_pieces("b", F.floor(F.col("length") / 2).cast("int"))).alias("key")))
    found = (chunks.join(grams, ["length", "key"]).where((F.length("b") > F.length("a")) | (F.col("a") < F.col("b")))
             .where(F.levenshtein("a", "b", 1) == 1).select("a", "a_n", "b", "b_n").distinct())
    both = F.array(F.struct(F.col("a").alias("word"), F.col("a_n").alias("n"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("b_n").alias("n"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    return found.select(F.inline(both))


def follow_forms(forms: DataFrame, steps: int) -> DataFrame:
    """(word, root) for every row of ``forms`` (word, form): the end of a chain of at most ``steps`` forms."""
    reached = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(steps, 1)))):  # each round doubles the steps taken
        reached = stored(reached, "spelling-roots")
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        reached = reached.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return reached


def spelling_variants(words: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """The frequent words among ``words`` (word, one row per occurrence) with the forms they are variants of.

    Returns word, n (occurrences), n_near (near words), form (the near word with the largest n, the first in code-point
    order among equals, if it has at least ``times`` the word's n; else null), form_n and root (the end of the chain of forms,
    the word itself without a form). Words need ``least_letters`` code points, at least four, and ``least_count`` occurrences.
    """
    counted = stored(words.where(F.length("word") >= max(least_letters, 4)).groupBy("word").agg(F.count("*").alias("n"))
                     .where(F.col("n") >= least_count), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    nearest = near_words(counted).groupBy("word", "n").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.order") >= times * F.col("n")
    judged = stored(nearest.select("word", "n_near", F.when(is_form, F.col("best.near")).alias("form"),
                                   F.when(is_form, -F.col("best.order")).alias("form_n")), "spelling-forms")
    # Along a chain n grows at least by ``times``, which bounds its length.
    most = counted.agg(F.max("n")).first()[0] or 1
    steps = math.ceil(math.log(most / least_count + 1, times)) + 1 if times > 1 else most
    roots = follow_forms(judged.where("form is not null").select("word", "form"), steps)
    return counted.join(judged, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
