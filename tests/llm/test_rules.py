"""Tokeniser measures, toxicity and languages on built texts."""

import random

import numpy as np
import pytest

from shelfmetrics.llm.fertility import quality_rules
from shelfmetrics.llm.page_language import page_languages
from shelfmetrics.llm.toxicity import labelled_texts, toxicity_scores
from tests.llm.corpus import WORD, documents, prose


def test_base_measures_match_a_plain_count(spark):
    rng = random.Random(6)
    twice = prose(rng, 8)
    texts = [f"{prose(rng, 20)} {twice} #a$ é {twice}\n{twice}\n{twice}\n \n", "one two", None, "", prose(rng, 300), "same " * 30]
    rows = {r.doc_id: r for r in quality_rules(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\x0c\r")]
        runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        repeated = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(5)}
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_texts_stay_in_place_while_labels_are_joined(spark, capsys):
    known = spark.range(2).selectExpr("id doc_id", "0 label", "0 part").repartition(2)
    labelled_texts(documents(spark, ["one", "two", "three"]), known.hint("merge")).explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_copies_do_not_set_what_is_usual(spark):
    rng = random.Random(12)
    # made-up junk: every word ends in marks
    junk = lambda words: " ".join(word + rng.choice(["***", "$$$", "###"]) for word in prose(rng, words).split())
    clean = [prose(rng, 300) for _ in range(40)] + [prose(rng, 100) for _ in range(20)] + [prose(rng, 1500), prose(rng, 40)]
    texts = clean + [junk(1000)] * 2 + [junk(65)] * 60
    kept = {r.doc_id: r.kept for r in quality_rules(documents(spark, texts)).collect()}
    assert [i for i in range(len(texts)) if kept[i]] == list(range(len(clean)))


def test_short_junk_is_judged_too(spark):
    rng = random.Random(13)
    # made-up junk: ten words that end in marks
    junk = [" ".join(word + rng.choice(["***$", "$$$#", "###*"]) * 3 for word in prose(rng, 10).split()) for _ in range(3)]
    clean = [prose(rng, n) for n in (12, 15, 20, 30) * 15]
    kept = {r.doc_id: r.kept for r in quality_rules(documents(spark, clean + junk)).collect()}
    assert [i for i in range(len(clean + junk)) if kept[i]] == list(range(len(clean)))


def test_toxicity_learns_from_a_few_labels(spark):
    # made-up texts: one kind has an insult of the built-in list in capitals
    texts = [f"{'YOU IDIOT!!! ' * 3 * (i % 2)}{prose(random.Random(i), 30)}" for i in range(16)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(4)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity_scores(documents(spark, texts), labels).collect()}
    assert min(scores[i] for i in range(1, 16, 2)) > max(scores[i] for i in range(0, 16, 2))


def test_toxicity_learns_unlisted_words(spark):
    rng = random.Random(7)
    def text(toxic):
        words = prose(rng, 60).split()
        for _ in range(3 * toxic):  # an invented insult with changing ends
            words.insert(rng.randrange(60), "Grobnak" + rng.choice(["", "en", "isch", "!"]))
        return " ".join(words)

    docs = documents(spark, [text(i % 4 == 0) for i in range(900)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity_scores(docs, labels).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 4 == 0) for i in range(600, 900)]) > 0.97
    assert all(0 <= s <= 1 for s in scores.values())


def test_toxicity_without_both_labels_is_their_share(spark):
    docs = documents(spark, ["a", None])
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in toxicity_scores(docs, none).collect()] == [0.0, 0.0]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [("the house and the garden are quiet tonight", "en"), ("das Haus und der Garten sind heute ruhig", "de")] * 20 + [("??", None)]
    return spark.createDataFrame(rows, "text string, lang string")


def test_page_evidence_is_combined(spark, texts):
    german, english = "<p>der Garten und das Haus sind ruhig</p>", "<p>the garden and the house are quiet</p>"
    rows = [(i, f"https://a.example.de/{i}", f'<html lang="de">{german}') for i in range(30)]
    rows += [(100 + i, f"https://b.example.com/{i}", f'<html lang="en"><script>der das und</script>{english}') for i in range(30)]
    # no text: the host decides; wrong declaration: the text does; nothing at all: any language
    rows += [(200, "https://a.example.de/x", None), (201, "https://b.example.com/y", f'<html lang="de">{english * 3}'), (202, None, None), (203, "no address", "")]
    found = {r.page_id: r for r in page_languages(spark.createDataFrame(rows, "page_id long, url string, html string"), texts).collect()}
    assert len(found) == len(rows)
    assert {found[i].lang for i in range(30)} == {"de"} and {found[100 + i].lang for i in range(30)} == {"en"}
    assert (found[200].lang, found[201].lang) == ("de", "en")
    assert found[202].confidence < found[200].confidence < 1
