"""Products matched across names that a test altered."""

from __future__ import annotations

from pricetrail.plans.matching import match_products


def matched(spark, ours: list, theirs: list) -> dict:
    tables = [spark.createDataFrame([(name,) for name in names], "name string") for names in (ours, theirs)]
    return {row.foreign: row.match for row in match_products(*tables).collect()}


def test_altered_names(spark):
    """Other order, capitals, accents, one misspelled word; missing, blank and repeated names."""
    ours = ["Silla  clásica Ñandú", "Silla clásica Arazá", "Mesa ratona Arazá", "Mate", "Mate", None, " ", "Termo Molle X200"]
    theirs = ["NANDU CLASICA SILL", "Araza mesa RATONNA", "mate", "Termo Molle", "Silla clásica Molle", "Silla clásica Arazá", None, ""]
    assert matched(spark, ours, theirs) == {
        "NANDU CLASICA SILL": "Silla  clásica Ñandú", "Araza mesa RATONNA": "Mesa ratona Arazá", "mate": "Mate", "Termo Molle": None,
        "Silla clásica Molle": None, "Silla clásica Arazá": "Silla clásica Arazá"}


def test_one_to_one(spark):
    """Of two entries for one product only the closer one counts."""
    assert matched(spark, ["Lámpara Tarumá"], ["lampara taruma", "lampar taruma"]) == {"lampara taruma": "Lámpara Tarumá", "lampar taruma": None}
    assert matched(spark, [], ["a"]) == {"a": None} and matched(spark, ["a"], []) == {}
