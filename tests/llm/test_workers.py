"""What one job leaves in a Python worker for the next."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from pricetrail.llm import jaccard, language
from pricetrail.llm.workers import remembered, tidy


def test_a_step_keeps_only_its_own_memory():
    made = []
    first, second = remembered(lambda key: made.append(("first", key))), remembered(lambda key: made.append(("second", key)))
    rows = pa.record_batch([pa.array([1, 2])], ["n"])
    for _ in range(2):
        first("a")
        second("b")
        assert list(tidy(iter, own=second)(iter([rows]))) == [rows]
    assert made == [("first", "a"), ("second", "b"), ("first", "a")]


def test_near_duplicates_forget_the_words_of_language_identification(spark):
    texts = ["the cat sat on the mat by the door", "el gato duerme en la casa de mi madre"]
    docs = spark.createDataFrame([(i, texts[i % 2], "en es".split()[i % 2]) for i in range(8)], "doc_id long, text string, lang string").coalesce(1)
    model = language.train(spark, docs, "\n".join("abcdefghijklmnopqrstuvwxyz"))

    def remembering(batches):
        from pricetrail.llm.language import _scorer

        for _ in batches:
            yield pa.record_batch([pa.array([_scorer.cache_info().currsize])], ["n"])

    def held() -> int:
        # More tasks than cores, so that every worker is asked.
        return spark.range(0, 64, 1, 64).mapInArrow(remembering, "n long").agg(F.max("n")).first()[0]

    language.identify(docs.repartition(8), model).agg(F.count("language")).first()
    assert held() == 1
    jaccard.frequent_grams(docs.repartition(64), 4)
    assert held() == 0
