"""Leaving out and repeating whole documents while their texts stay where they are.

A join of documents with a list of ids shuffles every text once the list is too long to broadcast.
Here ids are hashed to places, of which a table of bounded size says how often their documents stand.
Only documents that share a place with one of another number are joined with the list itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places for each id, as long as the table does not reach its largest size (a million numbers of 64 bits).
_PLACES_EACH = 4
_MOST_PLACES = 1 << 25
_IN_WORD = 32
#: Places have two bits. This value stands for all that they cannot say.
_UNSURE = 3


def repeat_rows(docs: DataFrame, times: DataFrame, most_places: int = _MOST_PLACES) -> DataFrame:
    """Every row of ``docs`` as often as ``times`` says, which has one row for each ``doc_id``, a missing one too.

    ``times`` is read more than once and should be stored.
    """
    places = min(most_places, 1 << (_PLACES_EACH * times.count() + _IN_WORD).bit_length())

    def place(doc_id: Column) -> Column:
        return F.pmod(F.xxhash64(doc_id.cast(times.schema["doc_id"].dataType)), F.lit(places))

    def bit(at: Column) -> Column:
        return (2 * (at % _IN_WORD)).cast("int")

    alike = F.when((F.min("times") == F.max("times")) & (F.max("times") < _UNSURE), F.max("times")).otherwise(_UNSURE)
    words = (
        times.groupBy(place(F.col("doc_id")).alias("place")).agg(alike.cast("long").alias("held"))
        .groupBy(F.floor(F.col("place") / _IN_WORD).alias("word"))
        .agg(F.bit_or(F.call_function("shiftleft", F.col("held"), bit(F.col("place")))).alias("bits"))
    )
    rows = docs.select(F.struct(*docs.columns).alias("document"), place(F.col("doc_id")).alias("place"))
    rows = rows.join(F.broadcast(words), F.floor(F.col("place") / _IN_WORD) == F.col("word"), "left")
    held = F.call_function("shiftright", F.col("bits"), bit(F.col("place"))).bitwiseAND(F.lit(3))
    rows = rows.select("document", F.coalesce(held, F.lit(0)).cast("int").alias("held"))

    asked = rows.where(F.col("held") == _UNSURE).join(times, F.col("document.doc_id").eqNullSafe(F.col("doc_id")))
    known = rows.where(F.col("held").between(1, _UNSURE - 1)).select("document", F.col("held").alias("times"))
    repeated = known.unionAll(asked.select("document", F.col("times").cast("int")))
    return repeated.select("document", F.explode(F.array_repeat(F.lit(True), F.col("times")))).select("document.*")
