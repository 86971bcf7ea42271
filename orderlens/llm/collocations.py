"""Frequent phrases and their cohesion by set-oriented relational mining (SETM).

The occurrences of phrases are a relation sorted by position, kept in stored blocks of text.
For each length:

1. a merge join of the relation with itself at the next position gives the phrases that are
   one word longer: both of their parts, without the last and without the first word, are frequent;
2. their 64-bit hashes are counted over all blocks, so that most rare phrases are never shuffled
   as text;
3. a semi-join with the hashes that are frequent decides which occurrences stay in the relation;
4. the texts that stay are counted over all blocks.

The semi-join tests a bit table of fixed size instead of the hashes themselves.  Phrases that
pass by chance or share a hash cost work only, as their texts are counted afterwards.

Positions skip one place where a piece of text ends, so no phrase crosses pieces.  Blocks have a
bounded size, and a long text may lie in several.  Only distinct hashes and phrases are shuffled,
never one row for each occurrence.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import HashFilter, stored
from orderlens.llm.words import mix

BLOCK_BYTES = 1 << 22
_END = b"."
#: Signs that end a piece, all read as one; what remains of white space are blanks and tabs.
_SIGNS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", _END * 9)
_RELATION = "lang string, relation binary, phrases array<string>, n array<long>"


def _packed(places: np.ndarray, phrases: np.ndarray) -> bytes:
    """Sorted positions, as differences, and the phrase at each."""
    return zlib.compress(np.concatenate([np.diff(places, prepend=0), phrases]).astype("<i4").tobytes(), 1)


def _unpacked(relation: bytes) -> tuple[np.ndarray, np.ndarray]:
    differences, phrases = np.frombuffer(zlib.decompress(relation), "<i4").reshape(2, -1)
    return np.cumsum(differences, dtype=np.int64), phrases


def _parts(text: str | None, size: int) -> Iterator[bytes]:
    """A text in parts of about `size` bytes, cut where pieces end."""
    data = (text or "").encode("utf-8", "replace").lower().translate(_SIGNS)
    at = 0
    while len(data) - at > size:
        cut = data.find(_END, at + size)
        if cut < 0:
            break
        yield data[at:cut]
        at = cut + 1
    yield data[at:]


def _words(size: int):
    """Blocks of pieces of one language: the occurrences of words, how many there are, and the distinct ones with their counts."""

    def block(lang: str, texts: list[bytes]) -> dict:
        numbers = defaultdict()
        numbers.default_factory = numbers.__len__
        numbers[_END]
        words = (_END + b" " + _END.join(texts).replace(_END, b" . ")).split()
        found = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        places = np.flatnonzero(found)
        phrases = found[places] - 1
        return {
            "lang": lang, "relation": _packed(places, phrases), "phrases": [w.decode() for w in numbers][1:],
            "n": np.bincount(phrases, minlength=len(numbers) - 1), "n_words": len(places),
        }

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, held = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                for part in _parts(text, size):
                    waiting[lang].append(part)
                    held += len(part) + 1
                    if held > size:
                        for k in list(waiting):
                            yield pd.DataFrame([block(k, waiting.pop(k))])
                        held = 0
        for k in list(waiting):
            yield pd.DataFrame([block(k, waiting.pop(k))])

    return run


def _hashes(lang: str, phrases: list[str]) -> np.ndarray:
    """What Spark's xxhash64(lang, phrase) gives."""
    seed = xxhash.xxh64_intdigest(lang.encode(), 42)
    return np.fromiter((xxhash.xxh64_intdigest(p.encode(), seed) for p in phrases), np.uint64, len(phrases))


def _semi_join(passed: np.ndarray, places: np.ndarray, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences of the phrases that passed a test, with these numbered anew."""
    number = np.where(passed, np.cumsum(passed) - 1, -1)[phrases]
    return places[number >= 0], number[number >= 0]


def _longer(batches: Iterator[pd.DataFrame], frequent: HashFilter) -> Iterator[tuple]:
    """For every block the occurrences of phrases one word longer than its frequent ones.

    Gives the language, the frequent texts, which two of them each longer phrase joins, its
    hash and count, and the positions and numbers of the longer phrases.
    """
    for batch in batches:
        for lang, relation, texts in zip(batch["lang"], batch["relation"], batch["phrases"], strict=True):
            hashes = _hashes(lang, texts)
            passed = frequent(hashes)
            places, phrases = _semi_join(passed, *_unpacked(relation))
            texts, hashes = np.asarray(texts, object)[passed], hashes[passed]
            beside = np.flatnonzero(np.diff(places) == 1)
            if len(beside):
                pairs, phrases, n = np.unique(phrases[beside] * len(texts) + phrases[beside + 1], return_inverse=True, return_counts=True)
                head, tail = divmod(pairs, len(texts))
                yield lang, texts, head, tail, mix(hashes[head] * np.uint64(3) + hashes[tail]), n, places[beside], phrases


def _hash_counts(frequent: HashFilter):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, _, _, _, hashes, n, _, _ in _longer(batches, frequent):
            yield pd.DataFrame({"hash": hashes.view(np.int64), "n": n})

    return run


def _relation(frequent: HashFilter, likely: HashFilter):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, texts, head, tail, hashes, n, places, phrases in _longer(batches, frequent):
            passed = likely(hashes)
            places, phrases = _semi_join(passed, places, phrases)
            if len(places):
                longer = [f"{a} {b[b.rfind(' ') + 1 :]}" for a, b in zip(texts[head[passed]], texts[tail[passed]], strict=True)]
                yield pd.DataFrame([{"lang": lang, "relation": _packed(places, phrases), "phrases": longer, "n": n[passed]}])

    return run


def frequent_phrases(documents: DataFrame, least: int = 100, longest: int = 5, block_bytes: int | None = None) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to `longest` words that occur at least `least` times in their language.

    Letters A-Z count as a-z; pieces end at `.,;:!?` and line ends, words at blanks and tabs.
    A null `lang` counts as `und`, a null text as empty.  Returns (lang, n), the word occurrences
    of each language, and (lang, words, phrase, f), each phrase with its count, overlaps included.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    blocks = stored(texts.mapInPandas(_words(block_bytes or BLOCK_BYTES), f"{_RELATION}, n_words long"))
    totals, found = blocks.groupBy("lang").agg(F.sum("n_words").alias("n")), []
    frequent = F.col("f") >= least
    for words in range(1, longest + 1):
        counts = blocks.select("lang", F.inline(F.arrays_zip(F.col("phrases").alias("phrase"), "n")))
        found.append(stored(counts.groupBy("lang", "phrase").agg(F.sum("n").alias("f")).filter(frequent).select("lang", F.lit(words).alias("words"), "phrase", "f")))
        if words == longest or found[-1].isEmpty():
            break
        passing, blocks = HashFilter(found[-1], F.xxhash64("lang", "phrase")), blocks.select("lang", "relation", "phrases")
        hashes = blocks.mapInPandas(_hash_counts(passing), "hash long, n long").groupBy("hash").agg(F.sum("n").alias("f"))
        blocks = stored(blocks.mapInPandas(_relation(passing, HashFilter(stored(hashes.filter(frequent)), F.col("hash"))), _RELATION))
    return totals, reduce(DataFrame.union, found)


def collocations(documents: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, covered_percent: int = 100) -> DataFrame:
    """The most cohesive phrases of 2 to `longest` words in each language.

    With a, l and r the counts of a phrase and of its two parts and n the words of its language, a
    cut scores floor(1000 * a * n / (l * r)); the phrase's score is that of its weakest cut, the
    first of equal ones.  Phrases inside a longer frequent one with at least `covered_percent` % of
    their count are left out.  Returns the first `top` of each language by score, count and text:
    lang, rank, phrase, a, l, r, n, score.  See `frequent_phrases` for words, pieces and nulls; an
    empty table gives an empty result, and repeated rows count each time.
    """
    totals, phrases = frequent_phrases(documents, least, longest)
    split = phrases.filter("words > 1").select("lang", "phrase", F.col("f").alias("a"), "words", F.split("phrase", " ").alias("w"))
    part = lambda start, length: F.array_join(F.slice("w", start, length), " ")
    cuts = split.select("lang", "phrase", "a", "words", "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("begin"), part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("rest")
    )
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    scored = (
        cuts.join(phrases.select("lang", F.col("phrase").alias("begin"), F.col("f").alias("l")), ["lang", "begin"])
        .join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
        .join(F.broadcast(totals), "lang")  # one row for each language
        .withColumn("above", 1000 * wide("a") * wide("n")).withColumn("below", wide("l") * wide("r"))
        .withColumn("score", F.expr("above div below"))
        .groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.first("n").alias("n"), F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    )
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda m: F.transform(F.sequence(F.lit(1), F.col("words") - m + 1), lambda at: part(at, m))))
    covers = split.filter("words > 2").select("lang", "a", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(covers, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        kept.select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score").withColumn("rank", F.row_number().over(best).cast("long"))
        .filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most cohesive phrases of each language in all documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
