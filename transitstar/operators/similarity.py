"""Short texts that differ by a few letters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One edit is allowed for each so many letters of the shorter text, up to a limit.
LETTERS_PER_EDIT = 6
MOST_EDITS = 3
GRAM = 2


def _grams(texts: DataFrame) -> DataFrame:
    places = F.sequence(F.lit(1), F.greatest(F.length("text") - GRAM + 1, F.lit(1)))
    return texts.select("text", F.explode(F.array_distinct(F.transform(places, lambda i: F.substring("text", i, GRAM)))).alias("gram"))


def near_texts(texts: DataFrame, references: DataFrame) -> DataFrame:
    """Pairs ``text``, ``reference``, ``distance`` within the allowed number of edits (0 for equal ones).

    ``texts`` and ``references`` have a column ``text``; repeated and null texts count once or not at all. An edit changes two
    letter pairs at most. So if the pairs of all texts are put into one order, the rare ones first, two near texts share one
    among their first few, and only texts that do are compared.
    """
    texts, references = (df.select("text").where("text is not null").distinct() for df in (texts, references))
    known = _grams(references)
    counts = known.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))

    def first(grams: DataFrame) -> DataFrame:
        ranked = F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "gram")))
        kept = F.slice(ranked, 1, GRAM * MOST_EDITS + 1)
        return grams.join(counts, "gram", "left").groupBy("text").agg(kept.alias("kept")).select("text", F.explode("kept.gram").alias("gram"))

    pairs = first(_grams(texts)).join(first(known).withColumnRenamed("text", "reference"), "gram").select("text", "reference").distinct()
    allowed: Column = F.floor(F.least(F.length("text"), F.length("reference")) / LETTERS_PER_EDIT)
    measured = pairs.withColumn("distance", F.levenshtein("text", "reference", MOST_EDITS))
    return measured.where((F.col("distance") >= 0) & (F.col("distance") <= allowed))


def nearest_text(texts: DataFrame, references: DataFrame) -> DataFrame:
    """``text`` and its nearest ``reference``, for the texts that have a near one; ties go to the first in order."""
    best = near_texts(texts, references).groupBy("text").agg(F.min(F.struct("distance", "reference")).alias("best"))
    return best.select("text", F.col("best.reference").alias("reference"))
