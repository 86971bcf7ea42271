"""Byte-level BPE encoding with a global shuffle of distinct words, and decoding.

Texts split into pre-tokens (words with the blank before them, numbers, runs of
signs, white space), each of which is encoded by itself.  A corpus repeats most of
them, so:

1. every task lists the distinct words of its texts, block by block;
2. a shuffle brings equal words together and each is encoded once for many blocks;
3. the ids go back to the blocks that hold the word, as one small dictionary for
   each block in the shared folder;
4. every text is put together again by looking up its words in order.

Only words are shuffled, never texts or positions; they travel packed, some hundred in
a row.  A block is a fixed volume of text, so a task needs the same memory however
large its partition is.  All splitting, looking up and joining is array work on whole
groups of texts.  The ranks travel with the tasks.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.shared_files import file_system, read_part, write_by_part
from orderlens.llm.storage import small_batches
from orderlens.llm.words import mix

RANKS = "byte_bpe_multi_50k.tiktoken"
#: How texts are split before the merges.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Code points with the Unicode property White_Space.
_WHITE = (*range(9, 14), 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288)
_LETTER, _NUMBER, _SPACE, _SIGN, _END = range(5)
_PIECE = 1 << 18  # characters split at a time
_BLOCK = 1 << 25  # characters that share a dictionary
_LISTED = 1 << 18  # distinct words that a task holds before it sends them
_GROUP_BITS = 10  # first bits of a word's hash; words that share them travel together
_PACKED = 1 << 20  # words of all blocks that a task holds before it packs them
_STEP = np.uint64(0x9E3779B97F4A7C15)


@cache
def _classes() -> np.ndarray:
    """Class of every code point, and of one beyond that marks the end of a text."""
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], _SIGN) for c in range(0x110000)] + [_END], np.uint8)
    table[list(_WHITE)] = _SPACE
    return table


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a .tiktoken file: one base64 token and its id on each line."""
    system, name = file_system(path)
    with system.open_input_stream(name) as file:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, file.read().splitlines())}


def word_encoder(ranks: dict[bytes, int]):
    """Function from one pre-token in UTF-8 to its ids as little-endian 32-bit integers."""
    import tiktoken

    encoding = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda word: np.array(encoding._encode_single_piece(word), "<u4").tobytes()


def split_words(points: np.ndarray) -> np.ndarray:
    """Start positions of the pre-tokens in code points; each text ends with the mark 0x110000, itself one start."""
    kind = _classes()[points]
    starts = np.ones(len(kind), bool)
    starts[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == _END)
    runs = np.flatnonzero(starts)
    runs = runs[kind[runs] == _SPACE]
    edges = np.flatnonzero(starts)
    after = edges[np.searchsorted(edges, runs, "right")]
    runs, after = runs[kind[after] != _END], after[kind[after] != _END]
    starts[after - 1] = True  # the last blank before a word stands apart from the others
    starts[after[points[after - 1] == 32]] = False  # and a plain one belongs to the word
    quotes = np.flatnonzero((points == 39) & starts)
    for at in quotes:
        for tail in _CONTRACTIONS:
            end = at + 1 + len(tail)
            if end < len(points) and all(points[at + 1 + i] == ord(c) for i, c in enumerate(tail)):
                starts[at + 1 : end] = False
                starts[end] = kind[end] == _LETTER or starts[end]
                break
    return np.flatnonzero(starts)


def _hashes(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """64-bit hash of each pre-token."""
    length = np.diff(starts, append=len(points))
    powers = np.full(int(length.max()), _STEP)
    powers[0] = 1
    place = np.arange(len(points)) - np.repeat(starts, length)
    codes = mix((points.astype(np.uint64) + np.uint64(1)) * _STEP) * np.multiply.accumulate(powers)[place]
    return mix(np.add.reduceat(codes, starts) + length.astype(np.uint64))


def _pieces(texts: pd.Series) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of texts as (first text, end, code points, word starts, word hashes)."""
    first, size, group = 0, 0, []
    for i, text in enumerate([*texts, None]):
        if group and (i == len(texts) or size + len(text or "") > _PIECE):
            points = np.frombuffer(b"".join(group), "<u4")
            starts = split_words(points)
            yield first, i, points, starts, _hashes(points, starts)
            first, size, group = i, 0, []
        group.append((text if isinstance(text, str) else "").encode("utf-32-le", "surrogatepass") + b"\0\0\x11\0")
        size += len(group[-1]) // 4


def text_blocks(batches: Iterator[pd.DataFrame], size: int = _BLOCK) -> Iterator[tuple[int, pd.DataFrame]]:
    """Rows with the number of their block: the characters before a text in its partition, in units of `size`.

    The numbers depend on the texts alone, not on how they are dealt into batches.
    """
    before = 0
    for batch in batches:
        if batch.empty:
            continue
        ends = before + np.cumsum([len(x) + 1 if isinstance(x, str) else 1 for x in batch["text"]], dtype=np.int64)
        block = np.concatenate([[before], ends[:-1]]) // size
        cuts = np.flatnonzero(np.diff(block, prepend=-1))
        for a, b in zip(cuts, [*cuts[1:], len(block)], strict=True):
            yield int(block[a]), batch.iloc[a:b]
        before = int(ends[-1])


def _part(block: int) -> int:
    """Number of a block of this task's partition among those of all partitions."""
    return TaskContext.get().partitionId() << 32 | block


def _words_at(points: np.ndarray, starts: np.ndarray, at: np.ndarray) -> list[bytes]:
    """Some of the words, in UTF-8."""
    ends = np.append(starts, len(points))
    return [points[a:b].tobytes().decode("utf-32-le", "replace").encode() for a, b in zip(starts[at], ends[at + 1], strict=True)]


def _distinct_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The distinct words of each block, joined by a byte that UTF-8 doesn't use, in one row for each group of hashes."""

    def joined(block: int, keys: list[np.ndarray], words: list[bytes]) -> pd.DataFrame:
        group = np.concatenate(keys) >> np.uint64(64 - _GROUP_BITS)
        order = np.argsort(group, kind="stable")
        group, cuts = np.unique(group[order], return_index=True)
        rows = [b"\xff".join([words[i] for i in order[a:b]]) for a, b in zip(cuts, [*cuts[1:], len(order)], strict=True)]
        return pd.DataFrame({"word_group": group.astype(np.int32), "part": _part(block), "words": rows})

    current, seen, keys, words = 0, np.zeros(0, np.uint64), [], []
    for block, texts in text_blocks(batches):
        if words and (block != current or len(words) > _LISTED):
            yield joined(current, keys, words)
            keys, words = [], []
        if block != current:
            current, seen = block, np.zeros(0, np.uint64)
        for _, _, points, starts, hashes in _pieces(texts["text"]):
            found, at = np.unique(hashes, return_index=True)
            new = ~np.isin(found, seen, assume_unique=True) & (points[starts[at]] != 0x110000)
            seen = np.sort(np.concatenate([seen, found[new]]))
            keys.append(found[new])
            words += _words_at(points, starts, at[new])
    if words:
        yield joined(current, keys, words)


def _planes(values: np.ndarray) -> bytes:
    """Integers with their first bytes together, then their second bytes and so on; the high ones are mostly zero."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_planes(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _encode_words(ranks: Broadcast):
    """Ids of the words, packed into one row for each block that needs some of them.

    The ids spell the words, so those needn't go with them.
    """

    def packed(encode, known: dict[bytes, int], wanted: dict[int, list[int]]) -> pd.DataFrame:
        ids = [encode(w) for w in known]
        length = np.array([len(x) // 4 for x in ids], "<u4")
        rows = [(part, _planes(length[words]), _planes(np.frombuffer(b"".join([ids[i] for i in words]), "<u4"))) for part, words in wanted.items()]
        return pd.DataFrame(rows, columns=["part", "length", "ids"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, known, wanted, held = word_encoder(ranks.value), {}, defaultdict(list), 0
        for batch in batches:
            for part, joined in zip(batch["part"], batch["words"], strict=True):
                words = joined.split(b"\xff")
                wanted[part] += [known.setdefault(w, len(known)) for w in words]
                held += len(words)
            if held > _PACKED:
                yield packed(encode, known, wanted)
                known, wanted, held = {}, defaultdict(list), 0
        if held:
            yield packed(encode, known, wanted)

    return run


class _TokenBytes:
    """The bytes that each id stands for."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = sorted((i, token) for token, i in ranks.items())
        self.length = np.zeros(tokens[-1][0] + 1, np.int64)
        self.length[[i for i, _ in tokens]] = [len(t) for _, t in tokens]
        self.first = np.cumsum(self.length) - self.length
        self.joined = np.frombuffer(b"".join(t for _, t in tokens), np.uint8)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        return _gather(self.joined, self.first[ids], self.length[ids])


class _Dictionary:
    """Ids of the words of one block; without a folder it starts empty."""

    def __init__(self, folder: str | None, part: int, ranks: Broadcast, tokens: _TokenBytes):
        self.encode, self.ranks = None, ranks
        columns = dict.fromkeys(("length", "ids"), pa.binary())
        table = read_part(folder, part, columns) if folder else pa.table({c: pa.array([], kind) for c, kind in columns.items()})
        length, ids = ([np.zeros(0, "<u4"), *(_from_planes(x.as_buffer(), "<u4") for x in table[c])] for c in table.column_names)
        keys = [self._keys(a, b, tokens) for a, b in zip(length, ids, strict=True)]
        self._set(*map(np.concatenate, (keys, length, ids)))

    @staticmethod
    def _keys(length: np.ndarray, ids: np.ndarray, tokens: _TokenBytes) -> np.ndarray:
        """Hashes of the words that the ids spell."""
        if not len(length):
            return np.zeros(0, np.uint64)
        spelled = tokens.decode(ids)
        size = np.add.reduceat(tokens.length[ids], np.cumsum(length, dtype=np.int64) - length)
        characters = np.cumsum(spelled & 0xC0 != 0x80)  # all bytes but the later ones of a character
        points = np.frombuffer(spelled.tobytes().decode().encode("utf-32-le"), "<u4")
        return _hashes(points, characters[np.cumsum(size) - size] - 1)

    def _set(self, keys: np.ndarray, length: np.ndarray, ids: np.ndarray) -> None:
        """The mark at the end of texts is no word: it must not be among the keys."""
        order, length = np.argsort(keys), length.astype(np.int64)
        self.keys, self.length, self.first = keys[order], length[order], (np.cumsum(length) - length)[order]
        self.ids = ids

    def look_up(self, points: np.ndarray, starts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in order, and how many ids each word has; end marks have none."""
        word = points[starts] != 0x110000
        at = np.minimum(np.searchsorted(self.keys, hashes), max(0, len(self.keys) - 1))
        missing = word & (self.keys[at] != hashes if len(self.keys) else True)
        if missing.any():  # no words were exchanged, or the tasks were numbered anew, e.g. after a change of the files
            self.encode = self.encode or word_encoder(self.ranks.value)
            new, i = np.unique(hashes[missing], return_index=True)
            more = [self.encode(w) for w in _words_at(points, starts, np.flatnonzero(missing)[i])]
            length, place = np.array([len(x) // 4 for x in more]), np.searchsorted(self.keys, new)
            first = len(self.ids) + np.cumsum(length) - length
            self.keys, self.length, self.first = (
                np.insert(old, place, x) for old, x in ((self.keys, new), (self.length, length), (self.first, first))
            )
            self.ids = np.append(self.ids, np.frombuffer(b"".join(more), "<u4"))
            return self.look_up(points, starts, hashes)
        length = np.where(word, self.length[at] if len(self.keys) else 0, 0)
        return _gather(self.ids, self.first[at[word]], length[word]), length


def _gather(values: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The slices values[first:first + length], joined."""
    skip = first - (np.cumsum(length) - length)
    return values[np.repeat(skip, length) + np.arange(int(length.sum()))]


def _encode_texts(folder: str | None, ranks: Broadcast, names: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, words, tokens = None, None, _TokenBytes(ranks.value)
        for block, texts in text_blocks(batches):
            if block != current:
                words = None  # frees the old dictionary before the next is read
                current, words = block, _Dictionary(folder, _part(block), ranks, tokens)
            for first, end, points, starts, hashes in _pieces(texts["text"]):
                ids, length = words.look_up(points, starts, hashes)
                stop = np.cumsum(length)[points[starts] == 0x110000]
                out = texts.iloc[first:end][names].copy()
                out["ids"] = [ids[a:b].tobytes() for a, b in zip([0, *stop[:-1]], stop, strict=True)]
                yield out

    return run


def encode(documents: DataFrame, ranks: str, keep: tuple[str, ...] = ("doc_id",), exchange: bool = True) -> DataFrame:
    """Token ids of every text, as binary: little-endian unsigned 32-bit integers.

    `ranks` is the path of a .tiktoken file; only the caller reads it, the executors get
    its content.  Returns the columns `keep` and `ids`, one row per row; null and empty
    texts have no ids.
    Strings of special tokens are ordinary text.  Repeated rows are encoded alike.

    Without `exchange` every task encodes the distinct words of its own blocks.  This
    needs no disk, but encodes words again that other blocks hold too.
    """
    spark = documents.sparkSession
    small_batches(spark)
    vocabulary = spark.sparkContext.broadcast(read_ranks(ranks))
    texts = documents.select(*keep, "text")
    folder = exchange and write_by_part(
        texts.mapInPandas(_distinct_words, "word_group int, part long, words binary")
        .repartition("word_group").sortWithinPartitions("word_group")
        .mapInPandas(_encode_words(vocabulary), "part long, length binary, ids binary")
    )
    kept = ", ".join(f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in keep)
    return texts.mapInPandas(_encode_texts(folder or None, vocabulary, list(keep)), f"{kept}, ids binary")


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """Adds `decoded`, the bytes that the ids stand for, by the token-byte table of the rank file."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = _TokenBytes(vocabulary.value)
        for batch in batches:
            yield batch.assign(decoded=[tokens.decode(np.frombuffer(x, "<u4")).tobytes() for x in batch["ids"]])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInPandas(run, f"{kept}, decoded binary")


def token_digests(documents: DataFrame, ranks: str) -> DataFrame:
    """Per document: doc_id, n_tokens, and SHA-256 digests of the ids and of the bytes they decode to."""
    return decode(encode(documents, ranks), ranks).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the multilingual byte-level vocabulary in TOKENIZER_DIR."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
