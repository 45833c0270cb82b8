"""Near copies against a comparison of all pairs."""

import random

from shelfmetrics.llm.components import components
from shelfmetrics.llm.near_copies import Search, near_copies, paired_blocks
from tests.llm.corpus import LOWER, WORD, documents, prose


def edited(rng, text, changes):
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = prose(rng, 1) + "q"
    return " ".join(words)


def brute_force(texts, width, percent):
    sets = []
    for text in texts:
        w = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set())
    of = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= percent * len(x | sets[j]):
                old, new = max(of[i], of[j]), min(of[i], of[j])
                of = [new if c == old else c for c in of]
    return of, [len(s) for s in sets]


def test_components_match_all_pairs(spark):
    rng = random.Random(1)
    texts = []
    for size in (1, 2, 3, 8, 70):  # groups of copies with up to four changed words
        base = prose(rng, 120)
        texts += [edited(rng, base, rng.randint(0, 4)) for _ in range(size)]
    step = prose(rng, 150)
    for _ in range(12):  # each like the one before, the last unlike the first
        texts.append(step)
        step = edited(rng, step, 2)
    passage = prose(rng, 80)  # shared, but not enough to make a copy
    texts += [passage + " " + prose(rng, 80) for _ in range(30)]
    texts += ["Same Words", "same words", "same", None, "", "  "]
    rng.shuffle(texts)
    expected, sizes = brute_force(texts, 5, 80)
    rows = {r.doc_id: r for r in near_copies(documents(spark, texts)).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == expected
    assert [rows[i].n_shingles for i in range(len(texts))] == sizes
    assert all(r.kept == (r.component_id == r.doc_id) for r in rows.values())


def test_pairs_in_crowded_nodes_are_found(spark):
    rng = random.Random(2)
    passage, texts = prose(rng, 200), []  # all share it, only two at a time are copies
    for _ in range(300):
        own = prose(rng, 60).split()
        texts += [" ".join([passage, *own]), " ".join([passage, *own[:34], *prose(rng, 26).split()])]
    rows = {r.doc_id: r.component_id for r in near_copies(documents(spark, texts), search=Search(node=20)).collect()}
    assert [i for i in rows if rows[i] != i - i % 2] == []


def test_nodes_too_large_for_a_task_are_divided_by_spark(spark):
    rng = random.Random(3)
    base = prose(rng, 120)
    texts = [edited(rng, base, rng.randint(0, 12)) for _ in range(150)] + [prose(rng, 50) for _ in range(20)]
    expected, _ = brute_force(texts, 5, 80)
    for search in (Search(), Search(node=10, whole=40, block=15, trees=24)):
        rows = {r.doc_id: r.component_id for r in near_copies(documents(spark, texts), search=search).collect()}
        assert [rows[i] for i in range(len(texts))] == expected


def test_each_pair_of_a_large_node_meets_once_in_small_tasks(spark):
    for n_outside, n_largest in ((400, 30), (10, 400), (30, 20)):
        size = n_outside + n_largest
        members = spark.range(size).selectExpr("1L AS node", "id AS doc_id", f"id < {n_outside} AS outside", f"{size}L AS size", f"{n_largest}L AS n_largest")
        tasks, met = {}, []
        for r in paired_blocks(members, 50).collect():
            tasks.setdefault(r.block, []).append(r)
        for rows in tasks.values():
            assert len(rows) < 2 * 50 * 1.5  # blocks are dealt by hash
            met += {(min(a.doc_id, b.doc_id), max(a.doc_id, b.doc_id)) for a in rows if a.left for b in rows if b.right and a != b}
        assert sorted(met) == [(a, b) for a in range(n_outside) for b in range(a + 1, size)]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 300)] + [(5, 5)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(found[i] == 100 for i in range(100, 161))
    assert all(found[i] == 7 for i in range(200, 300))
