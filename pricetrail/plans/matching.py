"""Products of two shops that write their names differently, matched one to one.

Names are compared as sets of words, whatever their order, case and accents. Two names meet if they have
all words in common but one of each, found by a join on what is left without each word. The odd words must
be spelled alike. A common word says little, so words count by their rarity. A pair is a match if each of
the two is the other's best, which leaves products without a counterpart unmatched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Letters with accents and, in the same order, without.
ACCENTED = "áàâäãåéèêëíìîïóòôöõúùûüñçý"
PLAIN = "aaaaaaeeeeiiiiooooouuuuncy"


def words(name: Column) -> Column:
    """The words of a name in lower case, without accents, in alphabetic order."""
    plain = F.translate(F.lower(name), ACCENTED, PLAIN)
    return F.array_sort(F.filter(F.split(plain, r"(?U)\s+"), lambda word: word != ""))


def _without_each_word(names: DataFrame, rarity: DataFrame) -> DataFrame:
    """For each name the rest of its words, as ``key`` with its ``weight``, without one word, or without none."""
    listed = names.select("name", F.posexplode(words(F.col("name"))).alias("place", "word")).join(rarity, "word")
    listed = listed.groupBy("name").agg(F.array_sort(F.collect_list(F.struct("place", "word", "rare"))).alias("held"))
    held, total = F.col("held"), F.aggregate("held", F.lit(0.0), lambda sum_, item: sum_ + item["rare"])

    def rest(item: Column) -> Column:
        return F.array_join(F.transform(F.filter(held, lambda other: other["place"] != item["place"]), lambda other: other["word"]), " ")

    one_out = F.transform(held, lambda item: F.struct(rest(item).alias("key"), item["word"].alias("odd"), item["rare"].alias("rare")))
    none_out = F.array(F.struct(F.array_join("held.word", " ").alias("key"), F.lit("").alias("odd"), F.lit(0.0).alias("rare")))
    return listed.select("name", total.alias("total"), F.explode(F.concat(one_out, none_out)).alias("part")).select("name", "total", "part.*")


def match_products(catalogue: DataFrame, foreign: DataFrame, least_alike: float = 0.7) -> DataFrame:
    """``foreign``, its ``match`` in the catalogue or null, and the ``score`` of the match, up to 1.

    Both tables have a column ``name``; missing, blank and repeated names are left out. At least
    ``least_alike`` of the letters of the two odd words must agree.
    """
    catalogue, foreign = (rows.select("name").where(F.size(words(F.col("name"))) > 0).distinct() for rows in (catalogue, foreign))
    everything = catalogue.unionAll(foreign)
    counts = everything.select(F.explode(F.array_distinct(words(F.col("name")))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    names = everything.agg(F.count("*")).scalar()
    rarity = counts.select("word", F.log1p(names / F.col("n")).alias("rare"))
    ours, theirs = (_without_each_word(rows, rarity) for rows in (catalogue, foreign))
    ours = ours.select("key", F.col("name").alias("match"), F.col("odd").alias("our_odd"), F.col("rare").alias("our_rare"))
    theirs = theirs.withColumnRenamed("name", "foreign")
    alike = 1 - F.levenshtein("odd", "our_odd") / F.greatest(F.char_length("odd"), F.char_length("our_odd"), F.lit(1))
    met = theirs.join(ours, "key").where((F.col("odd") == "") == (F.col("our_odd") == "")).withColumn("alike", alike).where(F.col("alike") >= least_alike)
    common, odd = F.col("total") - F.col("rare"), F.greatest("rare", "our_rare")
    pairs = met.groupBy("foreign", "match").agg(F.max((common + F.col("alike") * odd) / (common + odd)).alias("score"))
    first = [Window.partitionBy(side).orderBy(F.desc("score"), other) for side, other in (("foreign", "match"), ("match", "foreign"))]
    best = pairs.withColumns({"a": F.row_number().over(first[0]), "b": F.row_number().over(first[1])}).where("a = 1 and b = 1").drop("a", "b")
    return foreign.withColumnRenamed("name", "foreign").join(best, "foreign", "left").select("foreign", "match", "score")
