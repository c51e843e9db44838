"""Link names to the catalogue by the words they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def words_of(name: Column | str) -> Column:
    """The different words of a name, between spaces and commas, in alphabetical order."""
    return F.array_sort(F.array_distinct(F.filter(F.split(name, "[ ,]"), lambda w: w != "")))


def _rarest_words(names: DataFrame, counts: DataFrame, min_similarity: float) -> DataFrame:
    """One row for each of a name's rarest words, as many as it takes to meet every name that is similar enough.

    Of n words, two similar names share at least ``min_similarity * n``.  So they share one of the rarest
    ``n - min_similarity * n + 1`` words of each, if both count from the rarest word on in the same order.
    """
    known = names.select("words", F.explode("words").alias("word")).join(counts, "word", "left")
    ranked = known.groupBy("words").agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word"))).alias("ranked"))
    must_share = F.ceil(F.size("words") * F.lit(min_similarity) - F.lit(1e-9))
    rarest = F.slice("ranked", 1, F.greatest(F.size("words") - must_share + 1, F.lit(1)).cast("int"))
    return ranked.select("words", F.explode(rarest["word"]).alias("word"))


def link_names(names: DataFrame, catalogue: DataFrame, min_similarity: float = 0.6) -> DataFrame:
    """The catalogue row most similar to each name.

    ``names`` has a column product_name; ``catalogue`` has product_id and product_name.  Similarity is the share of words
    that both have in the words that either has; the smallest product_id wins ties.  Returns product_name, product_id,
    matched_name and similarity, which are NULL where no row reaches ``min_similarity`` (above 0) or the name has no words.

    Names and catalogue rows with the same words are compared once.  Only those that share one of their rarest words are
    compared at all, so the work follows the number of alike names, not that of all pairs.
    """
    worded = names.select("product_name", words_of("product_name").alias("words"))
    wanted = worded.where(F.size("words") > 0).select("words").distinct()
    rows = catalogue.select(words_of("product_name").alias("words"), F.struct("product_id", F.col("product_name").alias("matched_name")).alias("row"))
    offered = rows.where(F.size("words") > 0).groupBy("words").agg(F.min("row").alias("row"))
    counts = offered.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))

    ours = _rarest_words(wanted, counts, min_similarity)
    theirs = _rarest_words(offered, counts, min_similarity).withColumnRenamed("words", "other")
    near = F.size("words").between(F.size("other") * F.lit(min_similarity) - 1e-9, F.size("other") / F.lit(min_similarity) + 1e-9)
    pairs = ours.join(theirs, "word").where(near).select("words", "other").distinct()
    shared = F.size(F.array_intersect("words", "other"))
    alike = pairs.withColumn("similarity", shared / (F.size("words") + F.size("other") - shared)).where(F.col("similarity") >= min_similarity)
    scored = alike.join(offered.withColumnRenamed("words", "other"), "other")
    best = scored.groupBy("words").agg(F.min(F.struct(-F.col("similarity"), "row.product_id", "row.matched_name")).alias("best"))
    return worded.join(best, "words", "left").select(
        "product_name", "best.product_id", "best.matched_name", (-F.col("best.col1")).alias("similarity")
    )
