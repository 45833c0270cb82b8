"""Quality rules from tokeniser fertility.

Text that public vocabularies split into unusually short tokens, spell out in bytes, or
turn into few different tokens is rarely prose. Each text is measured with a byte-level
BPE vocabulary (tokens per word, characters per token, token entropy) and a vocabulary
with byte fallback (share of byte tokens). What is usual differs by language and length,
so the rejection bands are set around each language's own medians over the whole corpus.
Equal texts count once in them, and lengths with few texts lean on the whole language.

Words are encoded with one blank before them, each different word once per task; blanks
and line ends don't count.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmetrics.llm.tables import stored
from shelfmetrics.llm.words import BLANK, Block, blocks, windows

#: How the byte-level vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPEAT_WORDS = 5
MEASURES = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
            "n_tokens": "long", "chars_per_token": "double", "byte_share": "double", "token_entropy": "double"}


@dataclass(frozen=True)
class Bands:
    """How far a text may lie from the median of its language and length.

    Each is (distance, spread): short texts vary more, so a text of n tokens may be off by
    distance + spread / sqrt(n). ``tokens_per_word`` (above), ``chars_per_token`` (below
    and above) are shares of the median; ``token_entropy`` (below) is in bits and
    ``byte_share`` (above) in shares of all tokens. One ``long_word``, as long as so many usual
    ones, is no fault, which counts where there are few words.
    The median of the whole language counts as much as ``lean`` texts of the length.
    """

    tokens_per_word: tuple[float, float] = (0.2, 3.0)
    chars_per_token: tuple[float, float] = (0.2, 3.0)
    token_entropy: tuple[float, float] = (0.2, 3.0)
    byte_share: tuple[float, float] = (0.05, 1.0)
    long_word: float = 5.0
    lean: int = 20


class WordTokens:
    """Tokens of single words under both vocabularies, kept for words seen before."""

    MOST_WORDS = 1_000_000

    def __init__(self, folder: str, merges: str = "byte_bpe_50k.tiktoken", pieces: str = "piece_bpe_32k.model") -> None:
        import sentencepiece
        import tiktoken

        with open(os.path.join(folder, merges), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.merges = tiktoken.Encoding("merges", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, pieces))
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(self.pieces.get_piece_size())])
        self.forget()

    def forget(self) -> None:
        self.row: dict[int, int] = {}
        self.tokens = np.zeros(1 << 16, np.int32)
        self.first = np.zeros(1, np.int64)
        self.counts = np.zeros((0, 2), np.int64)

    def rows(self, hashes: np.ndarray, block: Block) -> np.ndarray:
        """For each word of ``block``, its row in ``first`` and ``counts``."""
        each, where, back = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.row) + len(each) > self.MOST_WORDS:
            self.forget()
        known, keys = self.row, each.tolist()
        new = [i for i, key in enumerate(keys) if key not in known]
        if new:
            data = block.data.tobytes()
            spans = zip(block.starts[where[new]].tolist(), block.ends[where[new]].tolist())
            words = [data[a:b].decode("utf-8", "replace") for a, b in spans]
            encoded = [self.merges.encode_ordinary(" " + word) for word in words]
            for i in new:
                known[keys[i]] = len(known)
            sizes = np.fromiter(map(len, encoded), np.int64, len(new))
            begin, total = int(self.first[-1]), int(sizes.sum())
            while begin + total > len(self.tokens):
                self.tokens = np.concatenate((self.tokens, np.zeros_like(self.tokens)))
            self.tokens[begin : begin + total] = np.fromiter((t for e in encoded for t in e), np.int32, total)
            self.first = np.concatenate((self.first, begin + np.cumsum(sizes)))
            pieces = self.pieces.encode(words, num_threads=1)
            self.counts = np.concatenate((self.counts, [(len(p), int(self.is_byte[p].sum())) for p in pieces]))
        return np.fromiter((known[key] for key in keys), np.int64, len(keys))[back]


@lru_cache(maxsize=1)
def word_tokens(folder: str) -> WordTokens:
    return WordTokens(folder)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each two neighbouring ``bounds``."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[bounds])


def repeated_words(hashes: np.ndarray, width: int = REPEAT_WORDS) -> int:
    """Words that lie in a run of ``width`` words which the text has twice or more."""
    runs = windows(hashes, width)
    if len(runs) < 2:
        return 0
    order = np.sort(runs)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    begins = np.isin(runs, twice).astype(np.int64)
    cover = np.concatenate((begins, np.zeros(width, np.int64)))
    cover[width:] -= begins
    return int((np.cumsum(cover) > 0).sum())


def repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _entropies(tokens: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Bits of the token distribution of each text."""
    keys = np.sort((owner.astype(np.int64) << 32) | tokens)
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(keys))).astype(float)
    of = keys[first] >> 32
    total = np.bincount(of, counts, texts)
    inner = np.bincount(of, counts * np.log2(counts), texts)
    return np.where(total > 0, np.log2(np.maximum(total, 1)) - inner / np.maximum(total, 1), 0.0)


def measure(block: Block, vocabularies: WordTokens) -> dict[str, np.ndarray]:
    """The MEASURES of each text of a block."""
    hashes, at, n = block.hashes(), block.first_word, len(block)
    words = np.diff(at)
    char = (block.data & 0xC0) != 0x80
    out = {"n_words": words, "word_chars": sums(char & ~BLANK[block.data], block.bounds), "n_symbols": sums(SYMBOLS[block.data], block.bounds)}
    out["n_dup_lines"] = np.array([repeated_lines(block.data[a:b].tobytes()) for a, b in zip(block.bounds[:-1], block.bounds[1:])])
    out["n_repeat_words"] = np.array([repeated_words(hashes[a:b]) for a, b in zip(at[:-1], at[1:])])
    rows = vocabularies.rows(hashes, block)
    first = vocabularies.first[rows]
    sizes = vocabularies.first[rows + 1] - first
    ends = np.cumsum(sizes)
    tokens = vocabularies.tokens[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + sizes, sizes)]
    out["n_tokens"] = sums(sizes, at)
    out["chars_per_token"] = out["word_chars"] / np.maximum(out["n_tokens"], 1)
    pieces, in_bytes = (sums(vocabularies.counts[rows, k], at) for k in (0, 1))
    out["byte_share"] = in_bytes / np.maximum(pieces, 1)
    out["token_entropy"] = _entropies(tokens, np.repeat(np.repeat(np.arange(n), words), sizes), n)
    return out


def text_measures(docs: DataFrame, vocabularies: str, keep: list[str], text: str = "text") -> DataFrame:
    """The MEASURES of every text beside the columns ``keep``. A null text has no words."""
    names = [f"kept_{i}" for i in range(len(keep))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(vocabularies)
        for batch in batches:
            found = [measure(block, tokens) for block in blocks(batch.column(len(keep)))]
            if found:
                columns = [pa.array(np.concatenate([f[k] for f in found]), pa.int64() if t == "long" else pa.float64()) for k, t in MEASURES.items()]
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *columns], names=[*names, *MEASURES])

    rows = docs.select(*(docs[c].alias(n) for c, n in zip(keep, names)), docs[text].alias("whole_text"))
    schema = ", ".join([f"{n} {docs.schema[c].dataType.simpleString()}" for c, n in zip(keep, names)] + [f"{k} {t}" for k, t in MEASURES.items()])
    return rows.mapInArrow(run, schema).withColumnsRenamed(dict(zip(names, keep)))


def base_failed() -> Column:
    """Fewer than ten words, or over a fifth of the words in repeated runs."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def usual_measures(rows: DataFrame, lang: str, names: tuple[str, ...], lean: int) -> DataFrame:
    """Medians of different texts by language and length: of_lang, of_class and usual_<name>.

    Each leans on the median of the whole language. The entropy of a text grows with its
    length, so what a class takes from the language is no more than its length allows.
    """
    different = (rows.groupBy(F.col(lang).alias("of_lang"), F.col("length_class").alias("of_class"), "text_key").agg(*(F.first(c).alias(c) for c in names))
                 .withColumn("entropy_share", F.col("token_entropy") / F.greatest(F.col("of_class") / 2, F.lit(1))))
    medians = lambda prefix, columns: [F.percentile_approx(c, 0.5, 1000).alias(f"{prefix}_{c}") for c in columns]
    classes = different.groupBy("of_lang", "of_class").agg(F.count("*").alias("n"), *medians("class", names))
    whole = different.groupBy(F.col("of_lang").alias("whole_lang")).agg(*medians("lang", (*names, "entropy_share")))
    wide = {c: F.col(f"lang_{c}") for c in names}
    wide["token_entropy"] = F.least("lang_token_entropy", F.col("lang_entropy_share") * F.col("of_class") / 2)
    usual = [((F.col("n") * F.col(f"class_{c}") + lean * wide[c]) / (F.col("n") + lean)).alias(f"usual_{c}") for c in names]
    return classes.join(whole, F.col("of_lang").eqNullSafe(F.col("whole_lang"))).select("of_lang", "of_class", *usual)


def judge(measures: DataFrame, lang: str = "lang", bands: Bands = Bands()) -> DataFrame:
    """Add ``base_failed``, ``reason`` (null if none) and ``kept`` to measured texts.

    The medians come from all different texts (by ``text_key``) that pass the base rules,
    by language and length (two classes for each doubling). Texts without a language form
    a group of their own.
    """
    rows = measures.withColumn("base_failed", base_failed()).withColumn("length_class", F.floor(2 * F.log2(F.greatest("n_tokens", F.lit(1)))))
    rows = rows.withColumn("tokens_per_word", F.col("n_tokens") / F.greatest("n_words", F.lit(1)))
    names = ("tokens_per_word", "chars_per_token", "token_entropy", "byte_share")
    usual = usual_measures(rows.where(~F.col("base_failed")), lang, names, bands.lean)
    room = {c: F.lit(getattr(bands, c)[0]) + getattr(bands, c)[1] / F.sqrt(F.greatest("n_tokens", F.lit(1))) for c in names}
    room["tokens_per_word"] += bands.long_word / F.greatest("n_words", F.lit(1))
    share = {c: F.col(c) / F.col(f"usual_{c}") - 1 for c in names[:2]}
    reason = (F.when(F.col("base_failed"), "base")
              .when(share["tokens_per_word"] > room["tokens_per_word"], "many tokens a word")
              .when(F.abs(share["chars_per_token"]) > room["chars_per_token"], "characters per token")
              .when(F.col("token_entropy") < F.col("usual_token_entropy") - room["token_entropy"], "few different tokens")
              .when(F.col("byte_share") > F.col("usual_byte_share") + room["byte_share"], "byte tokens"))
    return (rows.join(usual, F.col(lang).eqNullSafe(F.col("of_lang")) & (F.col("length_class") == F.col("of_class")), "left")
            .withColumn("reason", reason).withColumn("kept", F.col("reason").isNull()).drop("of_lang", "of_class", "text_key"))


def quality_rules(docs: DataFrame, vocabularies: str | None = None, bands: Bands = Bands(), keep: list[str] | None = None) -> DataFrame:
    """Judge every document: doc_id, lang, the MEASURES, base_failed, reason and kept.

    ``vocabularies``: the folder of the public vocabulary files, by default the one that
    TOKENIZER_DIR names; executors read it too. ``keep``: other columns to return in place
    of doc_id; lang must be one. Null, empty and blank texts have no words and fail the
    base rules. Repeated rows are judged each by itself. Further columns of ``docs`` play no part.
    """
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    measures = text_measures(keyed, vocabularies or os.environ["TOKENIZER_DIR"], [*(keep or ["doc_id", "lang"]), "text_key"])
    return judge(stored(measures, "text-measures"), bands=bands)
