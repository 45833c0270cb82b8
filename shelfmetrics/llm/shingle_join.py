"""Similar documents by a join on their rarest word shingles.

Two sets that are 80% alike must share one of the first fifth or so of their shingles, in
any order that is the same for all sets. Here rare shingles come first. Most shingles of a
text occur nowhere else, so most documents have only such ones in that prefix and need no
comparing at all. The others are joined on the shared shingles of their prefixes.

Steps:

1. Shingles are dealt by hash to tasks that count in how many different texts each occurs.
   They travel packed, many in a row. Those that a good part of all texts have are known
   beforehand and count as most frequent, so that no task gets all their texts.
2. Shingles that occur more than once go back to their text's own task, which picks the
   prefix and keeps the rest of them for the comparison; an intersection has no others.
3. In a list of documents that share a shingle, each is compared with a few of the others
   first. This links large groups of near copies without comparing all their pairs.
4. What is still in different groups is joined in full. The sets' sizes, the shingle's
   place in both prefixes and the spread of the remaining shingles rule out most pairs; what
   is left is compared exactly, each pair once.

Hashes of 64 bits stand for shingles and for whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmetrics.llm.components import components
from shelfmetrics.llm.near_copies import shingle_sets
from shelfmetrics.llm.tables import stored
from shelfmetrics.llm.words import mixed

#: Shingles that a task counts, or packs, at a time.
TASK_SHINGLES = 1 << 21
PACKED = 1 << 20
#: A shingle is common if one text in so many has it.
COMMON = 64
#: Parts into which a set's shingles are dealt to compare their spread.
CELLS = 64
ROUNDS = 4
#: Frequencies are ordered by a byte, on a log scale; common shingles have the last value.
MOST_FREQUENT = 255


def set_id(shingles: np.ndarray) -> int:
    return int(mixed(shingles).sum().view(np.int64))


def text_sets(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles and set_id, which equal sets share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), set_id(s)) for s in shingle_sets(batch.column(1), width)]
            if found:
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in zip(*found))], names=["doc_id", "n_shingles", "set_id"])

    return stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, n_shingles long, set_id long"), "text-sets")


def common_shingles(docs: DataFrame, width: int, n_docs: int, least: int) -> np.ndarray:
    """Hashes of shingles that about one text in ``COMMON`` has, sorted.

    They are looked for in batches of ``least`` texts or more. At most 2 * COMMON times as
    many as an average text has can reach that share, however many texts there are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch) >= least:
                shingles, n = np.unique(np.concatenate(list(shingle_sets(batch.column(0), width))), return_counts=True)
                often = n * COMMON >= len(batch)
                yield pa.RecordBatch.from_arrays([pa.array(shingles[often].view(np.int64)), pa.array(n[often])], names=["shingle", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return np.sort(np.array([r.shingle for r in counted.where(F.col("n") * 2 * COMMON >= n_docs).collect()], np.int64).view(np.uint64))


def packed_shingles(docs: DataFrame, width: int, n_tasks: int, common: np.ndarray) -> DataFrame:
    """All shingles with their set, many to a row. ``dealt``: the task that counts them."""

    def packed(sets: list[np.ndarray]) -> Iterator[tuple]:
        ids = np.array([set_id(s) for s in sets], np.int64)
        different = np.unique(ids, return_index=True)[1]
        sizes = np.array([len(sets[i]) for i in different])
        shingles, ids = np.concatenate([sets[i] for i in different]), np.repeat(ids[different], sizes)
        task = ((shingles >> np.uint64(32)) % np.uint64(n_tasks)).astype(np.int64)
        if len(common):
            task += n_tasks * (common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles)
        order = np.argsort(task, kind="stable")
        cuts = np.searchsorted(task[order], np.arange(2 * n_tasks + 1))
        for k in np.flatnonzero(np.diff(cuts)):
            rows = order[cuts[k] : cuts[k + 1]]
            dealt = k if k < n_tasks else -1 - int(ids[rows[0]] & 0xFFFFFFFF) - int(k)
            yield dealt, int(k % n_tasks), ids[rows].tobytes(), shingles[rows].astype(np.uint32).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row_batch(sets: list[np.ndarray]) -> pa.RecordBatch:
            kinds = pa.int64(), pa.int64(), pa.binary(), pa.binary()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*packed(sets)), kinds)], names=["dealt", "task", "ids", "shingles"])

        for batch in batches:
            sets, n = [], 0
            for s in shingle_sets(batch.column(0), width):
                if len(s):
                    sets.append(s)
                    n += len(s)
                if n >= PACKED:
                    yield row_batch(sets)
                    sets, n = [], 0
            if sets:
                yield row_batch(sets)

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "dealt long, task long, ids binary, shingles binary")


def _flat(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def prefixes(docs: DataFrame, every: DataFrame, width: int, percent: int, n_shingles: int, common: np.ndarray) -> DataFrame:
    """The sets that may have a partner, one row each. ``every``: the ``text_sets`` of ``docs``.

    set_id, n (size), shingles (those that other texts have too, sorted, as bytes), cells
    (how many of these are in each part of the hash range), prefix (those among the rarest
    that a partner must share one of) and alone (how many shingles no other text has; they come first).
    """
    n_tasks = n_shingles // TASK_SHINGLES + 1

    def repeated(table: pa.Table) -> pa.Table:
        ids, shingles = _flat(table, "ids", np.int64), _flat(table, "shingles", np.uint32)
        lengths = pc.binary_length(table.column("shingles")).to_numpy() // 4
        shingles = shingles.astype(np.uint64) | (np.repeat(table.column("task").to_numpy(), lengths).astype(np.uint64) << np.uint64(32))
        if table.column("dealt")[0].as_py() >= 0:
            runs = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            once = np.zeros(len(runs), bool)
            once[np.unique(ids[runs], return_index=True)[1]] = True  # equal sets from several tasks count once
            once = np.repeat(once, np.diff(np.append(runs, len(ids))))
            ids, shingles = ids[once], shingles[once]
            _, which, n = np.unique(shingles, return_inverse=True, return_counts=True)
            frequency = np.minimum(8 * np.log2(n), MOST_FREQUENT - 1).astype(np.uint8)[which]
            often = n[which] > 1
            ids, shingles, frequency = ids[often], shingles[often], frequency[often]
        else:
            frequency = np.full(len(ids), MOST_FREQUENT, np.uint8)
        own = ids % n_tasks
        order = np.argsort(own, kind="stable")
        cuts = np.searchsorted(own[order], np.arange(n_tasks + 1))
        rows = [(int(k), *(x[order[cuts[k] : cuts[k + 1]]].tobytes() for x in (ids, shingles, frequency))) for k in np.flatnonzero(np.diff(cuts))]
        columns = list(zip(*rows)) or [()] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), *[pa.binary()] * 3))], names=["own", "ids", "shingles", "frequencies"])

    def chosen(table: pa.Table, sizes: pa.Table) -> pa.Table:
        ids, shingles, frequency = (_flat(table, *c) for c in (("ids", np.int64), ("shingles", np.uint64), ("frequencies", np.uint8)))
        order = np.lexsort((shingles, frequency, ids))
        ids, shingles = ids[order], shingles[order]
        new = np.append(True, (ids[1:] != ids[:-1]) | (shingles[1:] != shingles[:-1]))[: len(ids)]
        ids, shingles = ids[new], shingles[new]
        first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])[: len(ids)])
        sizes = sizes.sort_by("set_id")
        n = sizes.column("n").to_numpy()[np.searchsorted(sizes.column("set_id").to_numpy(), ids[first])]
        n_repeated = np.diff(np.append(first, len(ids)))
        in_prefix = n + percent * -n // 100 + 1  # size less the least overlap, and one
        taken = in_prefix - (n - n_repeated)
        has = taken > 0
        row = np.repeat(np.cumsum(has) - 1, n_repeated)[inside := np.repeat(has, n_repeated)]
        early = (np.arange(len(ids)) - np.repeat(first, n_repeated) < np.repeat(taken, n_repeated))[inside]
        ids, shingles, count = ids[inside], shingles[inside], int(has.sum())
        cells = np.bincount(row * CELLS + (shingles % np.uint64(CELLS)).astype(np.int64), minlength=count * CELLS).astype(np.int32)
        ends = lambda lengths: pa.array(np.append(0, np.cumsum(lengths)), pa.int32())
        by_value = shingles[np.lexsort((shingles, row))].tobytes()
        offsets = ends(n_repeated[has] * 8)
        return pa.table({
            "set_id": pa.array(np.unique(ids)), "n": pa.array(n[has]), "shingles": pa.Array.from_buffers(pa.binary(), count, [None, offsets.buffers()[1], pa.py_buffer(by_value)]),
            "cells": pa.ListArray.from_arrays(ends(np.full(count, CELLS)), pa.array(cells)),
            "prefix": pa.ListArray.from_arrays(ends(np.minimum(taken, n_repeated)[has]), pa.array(shingles[early].view(np.int64))), "alone": pa.array((n - n_repeated)[has])})

    counted = packed_shingles(docs, width, n_tasks, common).groupBy("dealt").applyInArrow(repeated, "own long, ids binary, shingles binary, frequencies binary")
    sizes = every.where("n_shingles > 0 and doc_id is not null").select(F.pmod("set_id", F.lit(n_tasks)).cast("long").alias("own"), "set_id", F.col("n_shingles").alias("n")).distinct()
    return stored(counted.groupBy("own").cogroup(sizes.groupBy("own")).applyInArrow(chosen, "set_id long, n long, shingles binary, cells array<int>, prefix array<long>, alone long"), "shingle-prefixes")


def sizes_fit(n: tuple[Column, Column], alone: tuple[Column, Column], percent: int) -> Column:
    """Whether two sets can be alike by their sizes and by how many shingles each has ``alone``, in no other text."""
    shared = n[0] - alone[0], n[1] - alone[1]
    differ = alone[0] + alone[1] + F.abs(shared[0] - shared[1])
    return (F.least(*n) * 100 >= F.greatest(*n) * percent) & (differ * (100 + percent) <= (n[0] + n[1]) * (100 - percent))


def spread_fits(n: tuple[Column, Column], alone: tuple[Column, Column], cells: tuple[Column, Column], percent: int) -> Column:
    """Whether two sets can be alike by how their shingles spread over the parts of the hash range."""
    apart = F.aggregate(F.zip_with(*cells, lambda x, y: F.abs(x - y)), F.lit(0).cast("long"), lambda total, x: total + x)
    return (apart + alone[0] + alone[1]) * (100 + percent) <= (n[0] + n[1]) * (100 - percent)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are alike: first by the spread of their shingles, then by comparing them all."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = [len(np.intersect1d(*(np.frombuffer(s.as_buffer(), np.uint64) for s in both), assume_unique=True)) for both in zip(batch.column(3), batch.column(4))]
            same = np.array(same, np.int64)
            similar = pa.array(100 * same >= percent * (batch.column(2).to_numpy() - same))
            yield pa.RecordBatch.from_arrays([c.filter(similar) for c in batch.columns[:2]], names=["a", "b"])

    def with_sets(pairs: DataFrame, *columns: str) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("set_id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns)), side)
        return pairs

    spread = with_sets(pairs, "n", "cells", "alone")
    n, alone, cells = ((F.col(f"{c}_a"), F.col(f"{c}_b")) for c in ("n", "alone", "cells"))
    likely = stored(spread.where(spread_fits(n, alone, cells, percent)).select("a", "b", (n[0] + n[1]).alias("both")), "likely-pairs")
    needed = stored(sets.join(likely.select(F.col("a").alias("set_id")).union(likely.select("b")).distinct(), "set_id", "left_semi").select("set_id", "shingles"), "compared-sets")
    x, y = (needed.select(F.col("set_id").alias(c), F.col("shingles").alias(f"of_{c}")) for c in "ab")
    return stored(likely.join(x, "a").join(y, "b").select("a", "b", "both", "of_a", "of_b").mapInArrow(compare, "a long, b long"), "shingle-links")


def grouped(postings: DataFrame, links: DataFrame | None) -> DataFrame:
    """The postings with ``group``, what the links so far connect."""
    if links is None:
        return postings.withColumn("group", F.col("set_id"))
    found = components(links).select(F.col("id").alias("set_id"), "component")
    return stored(postings.join(found, "set_id", "left").withColumn("group", F.coalesce("component", "set_id")).drop("component"), "grouped-postings")


def few_partners(postings: DataFrame, partners: int, percent: int) -> DataFrame:
    """For each set, up to ``partners`` sets of other groups with which it shares most lists.

    In every list the same few documents are on offer, drawn by hash, so lists of any length cost one row a member.
    """
    drawn = [F.min(F.struct(F.xxhash64("set_id", F.lit(partners + k)), "set_id", "group", "n", "alone")) for k in range(partners)]
    lists = postings.groupBy("shingle").agg(F.array_distinct(F.array(*drawn)).alias("offered"), F.min("group").alias("least"), F.max("group").alias("most")).where("least <> most")
    offers = postings.join(lists.select("shingle", "offered"), "shingle").select("set_id", "group", "n", "alone", F.explode("offered").alias("other"))
    offers = offers.where((F.col("group") != F.col("other.group")) & sizes_fit((F.col("n"), F.col("other.n")), (F.col("alone"), F.col("other.alone")), percent))
    shared = offers.groupBy(F.col("set_id").alias("a"), F.col("other.set_id").alias("b")).agg(F.count("*").alias("shared"))
    best = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("shared"), "b"))
    return shared.withColumn("best", best).where(F.col("best") <= partners).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def all_partners(postings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of different groups that share a shingle early enough in both prefixes, and are spread enough alike."""
    groups = postings.groupBy("shingle", "group").agg(F.count("*").alias("members"))
    lists = groups.groupBy("shingle").agg(F.max(F.struct("members", "group")).alias("largest"), F.sum("members").alias("all")).where("all > largest.members")
    rows = postings.join(lists.select("shingle", F.col("largest.group").alias("largest")), "shingle")
    rows = stored(rows.join(sets.select("set_id", "cells"), "set_id"), "open-lists")
    x = rows.where("group <> largest").select("shingle", *(F.col(c).alias(f"{c}_x") for c in ("set_id", "group", "n", "alone", "place", "cells")))
    y = rows.select("shingle", "largest", *(F.col(c).alias(f"{c}_y") for c in ("set_id", "group", "n", "alone", "place", "cells")))
    n, alone, place, cells = ((F.col(f"{c}_x"), F.col(f"{c}_y")) for c in ("n", "alone", "place", "cells"))
    enough = F.least(n[0] - place[0], n[1] - place[1]) * (100 + percent) >= (n[0] + n[1]) * percent
    once = (F.col("group_y") == F.col("largest")) | (F.col("set_id_x") < F.col("set_id_y"))
    pairs = x.join(y, "shingle").where((F.col("group_x") != F.col("group_y")) & once & sizes_fit(n, alone, percent) & enough & spread_fits(n, alone, cells, percent))
    return pairs.select(F.least("set_id_x", "set_id_y").alias("a"), F.greatest("set_id_x", "set_id_y").alias("b")).distinct()


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80, common_in: int = 1000) -> DataFrame:
    """For each row of ``docs``: doc_id, n_shingles and component_id.

    Documents are linked if their sets of distinct ``width``-word shingles have at least
    ``percent`` of their union in common. Words are what the ASCII blanks separate, A-Z in
    lower case; a text with fewer words is one shingle. A component is what links connect,
    named by its smallest doc_id. Null, empty and blank texts have no shingles and are
    linked with nothing, like rows without a doc_id (component_id null). Repeated rows each
    appear. Other columns play no part. No pair is missed. ``common_in``: least texts in a
    batch from which common shingles are told.
    """
    every = text_sets(docs, width)
    size = every.agg(F.count("*").alias("n"), F.coalesce(F.sum("n_shingles"), F.lit(0)).alias("n_shingles")).first()
    texts = docs.where("doc_id is not null")
    sets = prefixes(texts, every, width, percent, size.n_shingles, common_shingles(texts, width, size.n, common_in))
    postings = stored(sets.select("set_id", "n", "alone", F.posexplode("prefix").alias("at", "shingle")).withColumn("place", F.col("alone") + F.col("at")).drop("at"), "prefix-postings")
    links, open_postings = None, grouped(postings, None)
    for k in range(ROUNDS):
        found = confirmed(few_partners(open_postings, 2**k, percent), sets, percent)
        if found.isEmpty():
            break
        links = found if links is None else links.union(found)
        open_postings = grouped(postings, links)
    found = confirmed(all_partners(open_postings, sets, percent), sets, percent)
    classes = components(found if links is None else links.union(found)).select(F.col("id").alias("set_id"), "component")
    filled = every.where("n_shingles > 0 and doc_id is not null")
    named = filled.groupBy("set_id").agg(F.min("doc_id").alias("smallest")).join(classes, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    of_set = named.join(smallest, "component").select(F.col("set_id").alias("of"), "component_id")
    rows = every.join(of_set, (F.col("set_id") == F.col("of")) & (F.col("n_shingles") > 0), "left")
    return rows.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
