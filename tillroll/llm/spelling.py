"""Grouping of spelling variants: words one edit apart, found among sorted permuterm rotations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import staged

LEAST_LETTERS, LEAST_COUNT = 5, 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MARK = "$"  # ends a word in its rotations; never a letter


def long_words(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for each run of Latin letters in whole texts, with A-Z as a-z.

    Shorter runs than LEAST_LETTERS are left out. Null and empty texts have no words.
    """
    letters = f"([a-z\\u00C0-\\u00FF]{{{LEAST_LETTERS},}})"
    return docs.select("doc_id", F.explode(F.regexp_extract_all(
        F.translate("text", UPPER, LOWER), F.lit(letters), F.lit(1))).alias("word"))


def count_words(words: DataFrame) -> DataFrame:
    """(word, n) of the words with LEAST_LETTERS letters that occur LEAST_COUNT times."""
    return (words.where(f"length(word) >= {LEAST_LETTERS}").groupBy("word")
            .agg(F.count("*").alias("n")).where(f"n >= {LEAST_COUNT}"))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, near, near_n) of words that differ by one letter, in both directions.

    `words` holds distinct words and their counts n. A word with its end mark is turned so
    that the edited letter comes last; what stands before that letter is then equal for all
    words that differ there, and is the whole rotation of the word that lacks it. Sorting
    brings those together. Members of such a range differ in one letter, so the alphabet
    bounds its length. In a run of equal letters only the last one counts as left out,
    which makes every pair appear once.
    """
    skipping = words.select("word", "n", F.explode(F.expr("sequence(1, length(word))")).alias("i")).select(
        "word", "n", F.expr(f"concat(substring(word, i + 1), '{MARK}', left(word, i - 1))").alias("prefix"),
        F.expr("substring(word, i, 1) != substring(word, i + 1, 1)").alias("ends_run"),
        F.lit(False).alias("whole"))
    whole = words.select("word", "n", F.explode(F.expr("sequence(0, length(word))")).alias("i")).select(
        "word", "n", F.expr(f"concat(substring(word, i + 1), '{MARK}', left(word, i))").alias("prefix"),
        F.lit(True).alias("ends_run"), F.lit(True).alias("whole"))
    member = F.struct("word", "n", "ends_run", "whole")
    ranges = (skipping.union(whole)
              .withColumn("others", F.collect_list(member).over(Window.partitionBy("prefix")))
              .where("size(others) > 1"))
    return (ranges.select("word", "ends_run", "whole", F.explode("others").alias("other"))
            .where("word != other.word and (whole = other.whole or ends_run and other.ends_run)")
            .select("word", F.col("other.word").alias("near"), F.col("other.n").alias("near_n")))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following (word, form) ends.

    Every pass doubles how far a word has followed its forms. A form occurs at least twice
    as often as its word, so chains are short and never close.
    """
    ways = staged(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(ways.join(ahead, "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root"),
                               F.col("next").isNotNull().alias("moved")), "forms")
        ways = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return ways


def group_variants(words: DataFrame) -> DataFrame:
    """Name the usual form of each word in `words` (word, n).

    A word's form is the most frequent word one letter away, the first in code-point order
    among equals, if it occurs at least twice as often; its root is where the forms end.
    Returns word, form, root, n, n_near (how many words are one letter away) and form_n.
    Words must be distinct and not null; other columns are ignored, and an empty table
    gives an empty one.
    """
    words = staged(words.select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    named = staged(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.expr("if(-best.order >= 2 * n, best.near, null)").alias("form"),
        F.expr("if(-best.order >= 2 * n, -best.order, null)").alias("form_n")), "named")
    roots = last_forms(named.where("form is not null"))
    return named.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
