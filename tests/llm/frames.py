"""Odd documents and helpers for the tests of the text operators."""

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG = "long words " * 30_000
# Made up for the tests: nulls, blanks, repeated rows and texts, and a text of one endless word.
ODD = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, " \n\t ", "en", None, 4), (4, LONG, "en", "a", len(LONG)),
       (5, "x" * 200_000, None, "b", 200_000), (6, "same text here now", "de", "a", 18), (7, "same text here now", "de", "b", 18),
       (7, "same text here now", "de", "b", 18), (8, "Grüße 😀 aus Köln", "de", "a", 16), (None, "no id", "en", "a", 5)]


def odd_documents(spark, *clashing: str):
    """The odd documents, with extra columns of the given names."""
    docs = spark.createDataFrame(ODD, SCHEMA)
    return docs.select("*", *[F.lit("extra").alias(name) for name in clashing])


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
