"""Scores of texts by a smoothed n-gram model, read as a weighted backoff automaton.

States are the words of the training part, as histories, and the root, which has none.  A
state has an arc for every word seen after it, with the log probability of that word; for
any other word its failure arc leads to the root at the cost of the backoff weight, and the
root has an arc for every word.  A text is traversed once from left to right: the state says
which word came last, and the log probabilities add up.

All words and all word pairs of the training part count.  The automaton of a large corpus
fits no single task, so every partition of documents gets the states and arcs that its own
texts use, through the shared folder.  Counts travel as packed arrays, one for each piece of
the range of hashes, as a row for each word pair would take several times the space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.shared_files import read_part, write_by_part
from orderlens.llm.storage import small_batches
from orderlens.llm.words import WHITE_SPACE, HashedTexts, WordHasher

DISCOUNT = 0.75  # taken from each count of a pair and given to the root
END = np.uint64(0x9D8E_11AD_5B0C_F3E1)  # the token that ends a text, and the history of its first word
_MERGE = 1 << 21
_PIECE_BYTES = 1 << 25  # of text for each piece of the range of hashes: what a task combines at a time
_LEAST_BITS = 10  # at least so many bits of a hash tell its piece, so that small inputs spread too
_ROWS = 64


def _tokens(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Groups of documents: their rows, all tokens, and where each document starts.

    Every document ends with END, so the token before the first word of any document is END,
    also for the first one if the tokens are read as a ring.
    """
    hasher = WordHasher(WHITE_SPACE)
    for batch in batches:
        for hashed in hasher.texts(batch["text"]):
            tokens = np.insert(hashed.words, hashed.offsets[1:], END)
            yield batch.iloc[hashed.first : hashed.first + len(hashed)], tokens, hashed.offsets[:-1] + np.arange(len(hashed))


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it."""
    return HashedTexts(0, np.array([0, len(tokens) + 1]), np.append(END, tokens)).runs(2)


def _learned(rows: pd.DataFrame, starts: np.ndarray, size: int) -> np.ndarray:
    """Whether each token is in a training document."""
    return np.repeat(~rows["held_out"].to_numpy(bool), np.diff(starts, append=size))


def _pack(values: np.ndarray) -> bytes:
    """64-bit integers with their first bytes together, then their second bytes and so on; most are zero and compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(kind).ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


def _sums(at: np.ndarray, n: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(at, n, size).astype(np.int64)


def _counted(found: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], bits: int) -> Iterator[pd.DataFrame]:
    """Sums of two counts by key over a whole partition, a row for each piece of the range of keys."""
    part, waiting, size = TaskContext.get().partitionId(), [], 0

    def merged() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, a, b = map(np.concatenate, zip(*waiting))
        every, at = np.unique(keys, return_inverse=True)
        return every, _sums(at, a, len(every)), _sums(at, b, len(every))

    for counts in found:
        waiting.append(counts)
        size += len(counts[0])
        if size > _MERGE:
            waiting, size = [merged()], 0
    if waiting:
        keys, a, b = merged()
        piece = (keys >> np.uint64(64 - bits)).astype(np.int64)
        cuts = np.append(np.flatnonzero(np.diff(piece, prepend=-1)), len(keys))
        for i in range(0, len(cuts) - 1, _ROWS):
            yield pd.DataFrame(
                [(part, piece[x], _pack_keys(keys[x:y]), _pack(a[x:y]), _pack(b[x:y])) for x, y in zip(cuts[i : i + _ROWS], cuts[i + 1 : i + _ROWS + 1])],
                columns=["part", "piece", "keys", "a", "b"],
            )


def _word_totals(at: np.ndarray, a: np.ndarray, b: np.ndarray, size: int):
    """Count and number of followers of each word, for every partition that has the word."""
    count, followers = _sums(at, a, size), _sums(at, b, size)
    return count[at], followers[at], np.ones(len(at), bool), (count.sum(), followers.sum(), np.count_nonzero(count))


def _pair_totals(at: np.ndarray, a: np.ndarray, b: np.ndarray, size: int):
    """Count of each pair, and a mark for one of the partitions that have it in training documents.

    A pair that occurs once goes only to partitions with the pair in held-out documents: in
    a training document, a pair without a total is one that occurs nowhere else.
    """
    count, marked = _sums(at, a, size), np.zeros(len(at), np.int64)
    learned = np.flatnonzero(a)
    marked[learned[np.unique(at[learned], return_index=True)[1]]] = 1
    needed = (count[at] > 1) | ((count[at] == 1) & (b > 0))
    return count[at], marked, needed, (count.sum(), np.count_nonzero(count), np.count_nonzero(count))


def _exchange(counts: DataFrame, totals: Callable) -> tuple[str, tuple[int, int, int]]:
    """Combine the counts of all partitions; returns the folder with what each one needs, and three sums over all keys."""

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        keys = [_unpack_keys(x) for x in rows["keys"]]
        cuts = np.cumsum([0, *map(len, keys)])
        every, at = np.unique(np.concatenate(keys), return_inverse=True)
        a, b, needed, sums = totals(at, *(np.concatenate([_unpack(x) for x in rows[c]]) for c in "ab"), len(every))
        out = []
        for part, own, x, y in zip(rows["part"], keys, cuts, cuts[1:]):
            some = needed[x:y]
            out.append((part, _pack_keys(own[some]), _pack(a[x:y][some]), _pack(b[x:y][some]), *(sums if x == 0 else (0, 0, 0))))
        return pd.DataFrame(out, columns=["part", "keys", "a", "b", "sum_a", "sum_b", "n_keys"])

    combined = counts.groupBy("piece").applyInPandas(combine, "part int, keys binary, a binary, b binary, sum_a long, sum_b long, n_keys long")
    folder = write_by_part(combined)
    sums = [F.coalesce(F.sum(c), F.lit(0)) for c in ("sum_a", "sum_b", "n_keys")]
    return folder, tuple(counts.sparkSession.read.schema("sum_a long, sum_b long, n_keys long").parquet(folder).agg(*sums).first())


class _Totals:
    """What one partition needs of the combined counts."""

    def __init__(self, folder: str):
        table = read_part(folder, TaskContext.get().partitionId(), dict.fromkeys(("keys", "a", "b"), pa.binary()))
        read = lambda column, unpack, kind: np.concatenate([np.zeros(0, kind), *(unpack(x.as_buffer()) for x in table[column])])
        keys = read("keys", _unpack_keys, np.uint64)
        order = np.argsort(keys)
        self.keys, self.a, self.b = keys[order], read("a", _unpack, np.int64)[order], read("b", _unpack, np.int64)[order]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        order, at = np.argsort(keys), np.empty(len(keys), np.int64)
        at[order] = np.searchsorted(self.keys, keys[order])  # neighbours in a row: far fewer cache misses
        at[at == len(self.keys)] = 0
        return np.where(self.keys[at] == keys, at, -1)


_CHANGED = "the documents were partitioned anew while they were scored"


def score_texts(documents: DataFrame, held_out: str = "crc32(cast(cast(doc_id as string) as binary)) % 7 = 2") -> DataFrame:
    """Log10 probability of every text under a model of the documents that aren't held out.

    `documents` needs doc_id and text; `held_out` is a condition on doc_id.  Tokens are runs
    without ASCII white space, with A-Z as a-z, and one end of text.  Returns one row per row:
    doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score (by
    add-one smoothed single tokens) and score (by the automaton).  Null and empty texts have the
    end token only; a null doc_id is a training document; repeated rows count each.
    """
    small_batches(documents.sparkSession)
    texts = documents.select("doc_id", "text", F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"))
    schema = "part int, piece int, keys binary, a binary, b binary"
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    bits = max(_LEAST_BITS, (size // _PIECE_BYTES).bit_length())

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found():
            for rows, tokens, starts in _tokens(batches):
                learned = _learned(rows, starts, len(tokens))
                yield _pairs(tokens), learned, ~learned

        return _counted(found(), bits)

    pair_folder, (pair_tokens, distinct_pairs, _) = _exchange(texts.mapInPandas(pairs, schema), _pair_totals)

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found():
            arcs = _Totals(pair_folder)
            for rows, tokens, starts in _tokens(batches):
                learned, at = _learned(rows, starts, len(tokens)), arcs.find(_pairs(tokens))
                new = learned & (at < 0)
                marked = np.flatnonzero(learned & (at >= 0))
                marked = marked[arcs.b[at[marked]] > 0]
                once, first = np.unique(at[marked], return_index=True)
                new[marked[first]] = True
                arcs.b[once] = 0
                yield tokens, learned, np.roll(new, -1)

        return _counted(found(), bits)

    word_folder, (total, followers, distinct) = _exchange(texts.mapInPandas(words, schema), _word_totals)
    if (total, followers) != (pair_tokens, distinct_pairs):
        raise RuntimeError(_CHANGED)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states, arcs = _Totals(word_folder), _Totals(pair_folder)
        for rows, tokens, starts in _tokens(batches):
            word, pair = states.find(tokens), arcs.find(_pairs(tokens))
            if (word < 0).any():
                raise RuntimeError(_CHANGED)
            count = states.a[word]
            root = (count + 1) / (total + distinct + 1)
            history = np.roll(count, 1)
            backoff = np.where(history > 0, DISCOUNT * np.roll(states.b[word], 1) / np.maximum(history, 1), 1)
            both = _learned(rows, starts, len(tokens)).astype(np.int64)
            both[pair >= 0] = arcs.a[pair[pair >= 0]]
            chance = backoff * root + np.maximum(both - DISCOUNT, 0) / np.maximum(history, 1)
            yield pd.DataFrame({
                "doc_id": rows["doc_id"].array, "held_out": rows["held_out"].array, "n_tokens": np.diff(starts, append=len(tokens)),
                "n_known": np.add.reduceat((count > 0).astype(np.int64), starts), "train_tokens": total,
                "base_score": np.add.reduceat(np.log10(root), starts), "score": np.add.reduceat(np.log10(chance), starts),
            })

    kind = documents.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(
        score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents, learned from six sevenths of them."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"))
