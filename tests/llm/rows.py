"""Made-up documents for the tests of the corpus operators: nulls, odd white space, repeats, long texts."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    common = ["the", "of", "and", "de", "la", "und", "in", "is"]
    made = lambda: "".join(draw.choice(["th", "er", "an", "ou", "re", "nd", "é", "st"]) for _ in range(draw.randint(1, 4)))
    text = " ".join(draw.choice(common) if draw.random() < 0.3 else made() for _ in range(words))
    return text.replace(" the ", ". The ").replace(" und ", ",\nund ")


def odd_texts() -> list:
    return [None, "", " ", "\n", "a", "a b", "Ünïcode 日本語 text here", "x  y \n z\t\t.", "12 345", *(prose(i, 30 * i + 1) for i in range(25)),
            prose(3, 91), prose(3, 91) + " end", prose(99, 9000), "\x00\x1c|\x7f", "<|endoftext|> it's"]


def documents(spark, texts, **more):
    rows = [(i * 3 - 4, t, "en", "s", None) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, SCHEMA)
    for name in ("ids", "start", "part", "key", "fp", "words", "text_"):  # clash with names that operators use
        from pyspark.sql import functions as F
        table = table.withColumn(name, F.lit("other"))
    return table.repartition(3)
