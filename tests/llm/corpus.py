"""Small corpora for the tests. All texts are made up of invented words."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = ["ba", "de", "ki", "lo", "mu", "na", "pe", "ri", "so", "tu", "va", "ze"]


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(words))


def documents(spark, texts, first: int = 0):
    rows = [(first + i, t, "xx", f"src{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Nulls in any column, empty, blank and very long texts, repeated rows, and columns named like those of the operators."""
    rng = random.Random(5)
    texts = [None, "", " \n\t\n", "one", "\n", prose(rng, 60_000), prose(rng, 40), prose(rng, 40), "É\x0bÀ\r\n" * 3, "x" * 50_000]
    rows = [(i, t, "xx" if i % 2 else None, "s" if i % 3 else None, len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[6], rows[6], (None, texts[6], None, None, None), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    return clashing(docs), len(rows)


def clashing(docs):
    from pyspark.sql import functions as F

    names = ["kept", "size", "score", "label", "node", "words", "n_lines", "kept_text", "repeated", "component_id", "position", "taken", "gone", "key", "id", "a", "window", "paragraph", "host", "target"]
    return docs.select("*", *(F.lit(1).alias(n) for n in names))
