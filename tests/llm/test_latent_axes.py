"""The latent axes of the benchmark search are learned from every document, however many words there are."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from lexirank.llm import decontamination


def test_axes_are_learned_from_all_documents(spark, monkeypatch):
    seen = []

    def note(words, weights):
        seen.append(words.count())
        return np.zeros((decontamination.FEATURES + 1, 0), np.float32)

    monkeypatch.setattr(decontamination, "latent_axes", note)
    text = F.repeat(F.lit("word "), 1_500_000)  # made up for the test
    docs = spark.range(6).select(F.col("id").alias("doc_id"), text.alias("text"))
    items = spark.createDataFrame([(1, "one two three")], "item_id BIGINT, text STRING")
    decontamination.find_leaks(docs, items)
    assert seen == [6]
