"""Finding benchmark questions in documents, also with other names and numbers in them.

Texts are reduced to templates: numbers, quantities, units and names become typed
placeholders. Template windows of the documents are joined with those of the benchmark,
and where most of a question is found, the words behind the placeholders are compared: a
re-parameterised question replaces each value by one other value throughout. This is
judged for each place where the question stands, since a document may hold it several
times with different values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmetrics.llm.tables import BLANKS, stored

#: Units of measure and money, as single words.
UNITS = ["mm", "cm", "m", "km", "inch", "inches", "feet", "yards", "mile", "miles", "g", "kg", "lb", "lbs", "pounds", "ounces", "tons", "ml", "l", "litres", "liters", "gallons",
         "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years", "cents", "dollars", "euros", "percent", "degrees", "mph"]
SLOTS = ["<number>", "<quantity>", "<unit>", "<name>"]
#: Benchmark windows up to this number are sent to every executor (about 100 bytes each); more are joined by a shuffle.
MOST_SENT = 500_000


def words(text: str) -> Column:
    return F.filter(F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), BLANKS), lambda w: w != "")


def template(word: Column) -> Column:
    """A placeholder, or the word in lower case.

    A capitalised word is a name wherever it stands, so a passage has the same template in
    any surroundings.
    """
    lower = F.lower(word)
    return (F.when(word.rlike(r"\d"), F.when(word.rlike(r"\d\p{Punct}*\p{L}"), "<quantity>").otherwise("<number>"))
            .when(word.rlike(r"^\P{L}*\p{Lu}\p{Ll}"), "<name>")
            .when(F.regexp_replace(lower, r"[.,;:!?]+$", "").isin(UNITS), "<unit>").otherwise(lower))


def literal(word: Column) -> Column:
    """The word in lower case, without quotes, brackets and sentence marks around it."""
    return F.regexp_replace(F.lower(word), r"""^["'“”„«»‘’‚(\[{*_]+|["'“”«»‘’)\]}*_.,;:!?]+$""", "")


def windows(text: str, width: int, build, form=template) -> Column:
    """``build(forms, words, start)`` for each run of ``width`` words; a shorter text is one run."""
    def each(both: Column) -> Column:
        last = F.greatest(F.size(both["words"]) - width + 1, F.lit(1))
        return F.when(F.size(both["words"]) > 0, F.transform(F.sequence(F.lit(1), last), lambda i: build(both["templates"], both["words"], i)))

    # a list of one, so that the words are split and reduced once for a text and not for each window
    split = F.transform(F.array(words(text)), lambda w: F.struct(F.transform(w, form).alias("templates"), w.alias("words")))
    return F.transform(split, each)[0]


def benchmark_windows(benchmark: DataFrame, width: int, literals: int) -> DataFrame:
    """item_id, place, window, slots, n_windows (different ones) and last place of each window that has enough plain words to tell.

    An item without such a window, such as a short question full of names, has its literal
    words as windows (``verbatim``).
    """
    def build(forms: Column, raw: Column, i: Column) -> Column:
        part = F.slice(forms, i, width)
        return F.struct(i.alias("place"), F.xxhash64(part).alias("window"), part.alias("templates"), F.slice(raw, i, width).alias("item_words"))

    def rows(items: DataFrame, form) -> DataFrame:
        return items.select("item_id", F.explode(windows("text", width, build, form)).alias("w")).select("item_id", "w.*", F.lit(form is literal).alias("verbatim"))

    telling = rows(benchmark, template).where(F.size(F.filter("templates", lambda t: ~t.isin(SLOTS))) >= literals)
    others = benchmark.join(telling.select("item_id").distinct(), "item_id", "left_anti")
    every = telling.union(rows(others, literal)).dropDuplicates(["item_id", "place", "window"])
    sizes = every.groupBy("item_id").agg(F.countDistinct("window").alias("n_windows"), F.max("place").alias("last"))
    return every.join(sizes, "item_id")


def document_windows(items: DataFrame, width: int, build) -> Column:
    """``build(forms, words, start, width)`` for the runs of a document in each form and width that the items have."""
    kinds = {(False, width)} | {tuple(row) for row in items.select("verbatim", F.size("templates")).distinct().collect()}
    each = [windows("text", size, lambda t, w, i, size=size: build(t, w, i, size), literal if verbatim else template) for verbatim, size in sorted(kinds)]
    return F.flatten(F.array(*each)) if len(each) > 1 else each[0]


def occurrences(offset: Column, last: Column) -> Column:
    """The groups that a match belongs to, by where the item would begin in the document.

    Matches at one offset are a copy with as many words as the item. Ranges of half the
    item's length, each overlapping the next by half, also hold a copy with words more or
    less, but never two copies. The whole document is a group too, for a copy torn apart.
    """
    reach = F.greatest(last, F.lit(4)) / 2
    places = [F.lit(0), offset, F.floor(offset / reach), F.floor(offset / reach + 0.5)]
    return F.array(*(F.struct(F.lit(k).alias("kind"), place.cast("long").alias("place")) for k, place in enumerate(places)))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5, share: float = 0.8, literals: int = 3) -> DataFrame:
    """Documents that hold a benchmark question: doc_id, item_id, found and consistent.

    ``found`` is the share of the question's template windows in one occurrence, and
    ``consistent`` the share of its placeholders whose value has become one and the same
    value throughout it; both are at least ``share``. The occurrence with most windows is
    given. Only windows with ``literals`` plain words count; an item without any is found
    word for word, however short it is. Null and empty texts hold nothing. Repeated rows count
    once; items are told apart by item_id. Other columns play no part.
    """
    items = stored(benchmark_windows(benchmark, width, literals), "benchmark-windows")
    send = F.broadcast if items.count() <= MOST_SENT else (lambda df: df)
    of_doc = docs.select("doc_id", F.explode(F.array_distinct(document_windows(items, width, lambda t, _, i, size: F.xxhash64(F.slice(t, i, size))))).alias("window"))
    hits = of_doc.join(send(items.select("item_id", "window", "n_windows").distinct()), "window")
    found = hits.groupBy("doc_id", "item_id").agg(F.countDistinct("window").alias("n"), F.first("n_windows").alias("n_windows"))
    found = stored(found.select("doc_id", "item_id", (F.col("n") / F.col("n_windows")).alias("found")).where(F.col("found") >= share), "benchmark-hits")

    def values(forms: Column, raw: Column, i: Column, size: int) -> Column:
        return F.struct(i.alias("at"), F.xxhash64(F.slice(forms, i, size)).alias("window"), F.slice(raw, i, size).alias("doc_words"))

    hit_docs = docs.select("doc_id", "text").join(found.select("doc_id").distinct(), "doc_id", "left_semi")
    rows = hit_docs.select("doc_id", F.explode(document_windows(items, width, values)).alias("w")).select("doc_id", "w.*")
    pairs = rows.join(send(items), "window").join(found.select("doc_id", "item_id"), ["doc_id", "item_id"])
    pairs = stored(pairs.withColumn("occurrence", F.explode(occurrences(F.col("at") - F.col("place"), F.col("last")))), "benchmark-occurrences")
    one = ["doc_id", "item_id", "occurrence"]
    whole = pairs.groupBy(*one).agg((F.countDistinct("window") / F.first("n_windows")).alias("found")).where(F.col("found") >= share)
    slot = F.explode(F.filter(F.arrays_zip("templates", "item_words", "doc_words"), lambda s: s["templates"].isin(SLOTS)))
    bare = lambda c: F.regexp_replace(F.lower(c), r"^\p{Punct}+|\p{Punct}+$", "")
    slots = pairs.select(*one, slot.alias("s")).select(*one, F.col("s.templates").alias("kind"), bare("s.item_words").alias("was"), bare("s.doc_words").alias("now"))
    mapped = slots.groupBy(*one, "kind", "was", "now").agg(F.count("*").alias("n"))
    usual = mapped.groupBy(*one, "kind", "was").agg(F.max("n").alias("usual"), F.sum("n").alias("n"))
    agreed = usual.groupBy(*one).agg((F.sum("usual") / F.sum("n")).alias("consistent"))
    passed = whole.join(agreed, one, "left").fillna(1.0, ["consistent"]).where(F.col("consistent") >= share)
    return passed.groupBy("doc_id", "item_id").agg(F.max(F.struct("found", "consistent")).alias("best")).select("doc_id", "item_id", "best.*")
