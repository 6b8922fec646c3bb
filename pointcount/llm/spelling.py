"""Groups spelling variants of words: those one inserted, deleted or replaced letter apart.

A word is closed with a terminator and rotated to each of its places. Rotated so that some
letter comes last, near words differ in nothing but that letter: they share all before it.
In the sorted rotations each set of near words thus lies together, and one scan tells every
word how many neighbours it has and which of them is the most frequent. No pairs are stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointcount.llm.common import checked_broadcast, lower_ascii, saved

LETTERS = "[a-zÀ-ÿ]+"
TERMINATOR = "\0"


def words_in(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (doc_id, word) for each run of letters; A-Z are lower-cased, null texts have none."""
    words = F.regexp_extract_all(lower_ascii(F.col(text_col)), F.lit(LETTERS), F.lit(0))
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(words).alias("word"))


def rotations(words: DataFrame) -> DataFrame:
    """The rotations of each word (word, n), as `start`, the part that near words share.

    With `skipped`, the rotation's last letter is left out: the edited one. Without, the rotation
    is whole: a longer word's letter is missing after it. `counts` is false where deleting the letter
    before the skipped one gives the same word, so that no pair is counted twice.
    """
    word, place = F.col("word"), F.col("place")
    after = F.concat(F.substr(word, place + 1 + F.col("skipped").cast("int")), F.lit(TERMINATOR), F.substr(word, F.lit(1), place))
    twice = F.col("skipped") & (place > 0) & (F.substr(word, place, F.lit(1)) == F.substr(word, place + 1, F.lit(1)))
    places = F.sequence(F.lit(0), F.char_length(word))
    return (words.select("word", "n", F.explode(places).alias("place"))
            .withColumn("skipped", F.explode(F.array(F.lit(True), F.lit(False))))
            .where(~F.col("skipped") | (place < F.char_length(word)))
            .select(after.alias("start"), "word", "n", "skipped", (~twice).alias("counts")))


def neighbours(words: DataFrame) -> DataFrame:
    """For each word (word, n) that has near words: n_near, and the most frequent one as `best` (n, word).

    Ties go to the word that comes first in code-point order.
    """
    order = F.struct((-F.col("n")).alias("n"), "word")
    scan = Window.partitionBy("start").orderBy(order)
    group = scan.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    others = F.count_if("skipped").over(group) - 1
    whole = F.count_if(~F.col("skipped")).over(group)
    longer = F.count_if(F.col("skipped") & F.col("counts")).over(group)
    near = F.when(F.col("skipped"), others + F.when(F.col("counts"), whole).otherwise(0)).otherwise(longer)
    best = F.when(F.row_number().over(scan) == 1, F.lead(order).over(scan)).otherwise(F.first(order).over(group))
    found = rotations(words).select("word", near.alias("near"), best.alias("best")).where("best IS NOT NULL")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.n")).alias("n"), "best.word").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follows each word's form to the last one, as `root`; `forms` has the columns word and form.

    Every pass doubles the steps taken, and a form is always more frequent than its word, so
    a few passes do.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = checked_broadcast(roots.select(F.col("word").alias("root"), F.col("root").alias("next")))
        further = saved(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = further.drop("moved")
        if further.where("moved").isEmpty():
            return roots


def group_spellings(words: DataFrame, least_letters: int = 6, least_uses: int = 5, ratio: int = 5) -> DataFrame:
    """One row per distinct word: word, form, root, n, n_near, form_n.

    `words` has one row per use, with the column `word`; nulls are ignored. Words with fewer letters
    or uses are left out. A word's form is its most frequent near word (ties: the first by code
    points) if that has at least `ratio` times its uses, else null. The root is the last form reached
    from the word, the word itself if it has no form. An empty table gives an empty result.
    """
    counted = saved(words.where(F.char_length("word") >= least_letters).groupBy("word")
                    .agg(F.count("*").alias("n")).where(F.col("n") >= least_uses), "word-counts")
    usual: Column = F.col("best.n") >= ratio * F.col("n")
    known = saved(counted.join(neighbours(counted), "word", "left").select(
        "word", F.when(usual, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.n")).alias("form_n")), "near-words")
    roots = last_forms(known.where("form IS NOT NULL"))
    return known.join(checked_broadcast(roots), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
