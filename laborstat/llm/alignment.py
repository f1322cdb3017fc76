"""Which tokens of two tokenizers cover the same text.

Each tokenizer gives a matrix of its tokens by the bytes they cover. The product
of one with the transpose of the other holds an entry for each pair of tokens
that overlap, and its value is the number of shared bytes: a link. Where tokens
of both end at the same byte, the text is cut into groups; the product of the
matrices of tokens by groups links all tokens of a group.

No token crosses the start of a word, so words are aligned once and remembered.
"""

from __future__ import annotations

import gc
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from laborstat.llm.groups import map_groups
from laborstat.llm.sparse import Rows, ranges
from laborstat.llm.staging import staged
from laborstat.llm.token_files import _byte_chars
from laborstat.llm.words import PIECE, WordMemo, parts

_WORDS_AT_ONCE = 10_000


class Aligned(NamedTuple):
    """The tokens of several texts, one after the other; `a_of` and `b_of` count those of each text."""

    a: np.ndarray
    b: np.ndarray
    a_of: np.ndarray
    b_of: np.ndarray
    links: Rows
    a_group: np.ndarray
    b_group: np.ndarray

    def group_links(self) -> Rows:
        """The links between all tokens that share a group; values are 1."""
        n = int(self.a_group[-1]) + 1 if len(self.a_group) else 0
        one, other = (Rows.ones(np.ones(len(g), np.int64), g, n) for g in (self.a_group, self.b_group))
        return one.times(other.transposed())


def _overlaps(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[Rows, np.ndarray, np.ndarray]:
    """Links of two runs of tokens over the same bytes, and the group of each token."""
    n = int(a_sizes.sum())
    bytes_of = np.arange(n)
    links = Rows.ones(a_sizes, bytes_of, n).times(Rows.ones(b_sizes, bytes_of, n).transposed())
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    both = np.intersect1d(a_ends, b_ends, assume_unique=True)
    return links, np.searchsorted(both, a_ends), np.searchsorted(both, b_ends)


class _Numbers(WordMemo):
    """Numbers words in the order in which they are first seen. Their tokens are found later, many words at once."""

    def __init__(self) -> None:
        self.waiting: list[str] = []
        self.known = 0

    def value(self, pieces: list[str]) -> int:
        return self.new("".join(pieces))

    def new(self, word: str) -> int:
        self.waiting.append(word)
        self.known += 1
        return self.known - 1

    def __missing__(self, word: str) -> int:
        self[word] = found = self.new(word)
        return found


class Aligner:
    """Aligns a byte-level BPE tokenizer (a) with a SentencePiece model (b).

    Both read the text with a blank before it. Names of special tokens are
    ordinary text. A text that the tokens of either don't spell exactly has none.
    """

    def __init__(self, tokenizer_json: str, model: bytes):
        self.sources = tokenizer_json, model
        self.first = Tokenizer.from_str(tokenizer_json)
        self.first.encode_special_tokens = True
        self.second = second = sentencepiece.SentencePieceProcessor(model_proto=model)
        byte_of = {c: bytes([i]) for i, c in enumerate(_byte_chars())}
        vocabulary = self.first.get_vocab(with_added_tokens=True)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = b"".join(byte_of.get(c, c.encode()) for c in token)
        self.b_bytes = [
            bytes([int(second.id_to_piece(i)[3:5], 16)])
            if second.is_byte(i)
            else second.id_to_piece(i).replace("▁", " ").encode()
            for i in range(second.get_piece_size())
        ]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes))
        self.forget()

    def __reduce__(self):
        return Aligner, self.sources

    def forget(self) -> None:
        self.numbers = _Numbers()

    def keep(self, words: np.ndarray) -> None:
        """Forgets all words but those of the given numbers, which are numbered anew in their order."""
        old, self.numbers = self.numbers, _Numbers()
        place = dict(zip(words.tolist(), range(len(words))))
        self.numbers.update((word, place[n]) for word, n in old.items() if n in place)
        self.numbers.known = len(words)

    def word_numbers(self, text: str) -> np.ndarray:
        return np.array([n for part in parts(f" {text}") for n in self.numbers.values_of(part)], np.int64)

    def align_waiting(self) -> tuple[np.ndarray, Aligned]:
        """Tells which of the words new since the last call are spelled exactly, and aligns those."""
        words, self.numbers.waiting = self.numbers.waiting, []
        a = []
        for i in range(0, len(words), _WORDS_AT_ONCE):  # what the tokenizer returns takes far more memory than the ids
            part = words[i : i + _WORDS_AT_ONCE]
            a += [found.ids for found in self.first.encode_batch_fast(part, add_special_tokens=False)]
        # A word starts with a blank or a line end, so it is encoded alike after any other.
        b = [ids[1:] for ids in self.second.encode([f"a{word}" for word in words], num_threads=1)]
        exact = np.ones(len(words), bool)
        for ids, table in ((a, self.a_bytes), (b, self.b_bytes)):
            # Mostly every word is what its tokens spell, so all are compared at once first.
            if b"".join(map(table.__getitem__, chain.from_iterable(ids))) != "".join(words).encode():
                exact &= [b"".join(map(table.__getitem__, own)) == word.encode() for word, own in zip(words, ids)]
        lists = [[ids if ok else [] for ids, ok in zip(side, exact)] for side in (a, b)] if not exact.all() else [a, b]
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in lists)
        a_of, b_of = (np.fromiter(map(len, side), np.int64, len(side)) for side in lists)
        return exact, Aligned(a, b, a_of, b_of, *_overlaps(self.a_sizes[a], self.b_sizes[b]))


@lru_cache
def _texts(n: int, mark: str) -> np.ndarray:
    """The ids below n as text followed by a comma, then all of them followed by `mark`."""
    return np.array([f"{i}{end}" for end in (",", mark) for i in range(n)], object)


class _Words:
    """What is known of each word: tokens, groups and links."""

    def __init__(self) -> None:
        self.numbers = np.empty((5, 0), np.int64)  # exact, a tokens, b tokens, groups, group links
        self.groups: list[str] = []
        self.links = Rows.ones(np.empty(0, np.int64), np.empty(0, np.int64), 0)
        self.uses = np.empty(0, np.int64)

    def keep_frequent(self) -> np.ndarray:
        """Forgets the words used fewer than three times; returns the old numbers of the others."""
        kept = np.flatnonzero(self.uses > 2)
        links, sizes = self.links, self.links.sizes[kept]
        self.links = Rows.ones(sizes, links.columns[ranges(links.starts[kept], sizes)], 0)
        self.numbers, self.groups = self.numbers[:, kept], [self.groups[i] for i in kept.tolist()]
        self.uses = np.zeros(len(kept), np.int64)
        return kept

    def add(self, exact: np.ndarray, found: Aligned, sizes: tuple[int, int]) -> None:
        """Adds aligned words; `sizes` are those of the two vocabularies."""
        a_word, b_word = (np.repeat(np.arange(len(exact)), n) for n in (found.a_of, found.b_of))
        n_groups = int(found.a_group[-1]) + 1 if len(found.a_group) else 0
        group_word = np.zeros(n_groups, np.int64)
        group_word[found.a_group] = a_word
        a_in, b_in = (np.bincount(g, minlength=n_groups) for g in (found.a_group, found.b_group))
        counts = [np.bincount(w, minlength=len(exact)) for w in (a_word, b_word, group_word)]
        shared = np.bincount(group_word, a_in * b_in, len(exact)).astype(np.int64)
        self.numbers = np.concatenate([self.numbers, [exact, *counts, shared]], axis=1)

        # The ids of a group's tokens side by side: a1,a2|b1;a3|b2,b3
        last_a, last_b = (np.diff(g, append=n_groups) > 0 for g in (found.a_group, found.b_group))
        tokens = np.concatenate(
            [_texts(n, mark)[ids + n * last] for n, mark, ids, last in zip(sizes, "|;", (found.a, found.b), (last_a, last_b))]
        )
        order = np.argsort(np.concatenate([found.a_group * 2, found.b_group * 2 + 1]), kind="stable")
        tokens = tokens[order].tolist()
        ends = np.cumsum(found.a_of + found.b_of).tolist()
        self.groups += ["".join(tokens[start:end]) for start, end in zip([0, *ends], ends)]

        pair = found.a[found.links.entry_rows()] << 32 | found.b[found.links.columns]
        sizes = np.bincount(a_word[found.links.entry_rows()], minlength=len(exact))
        both = np.concatenate([self.links.sizes, sizes]), np.concatenate([self.links.columns, pair])
        self.links = Rows.ones(*both, 0)


_ROWS = (
    "key long, n_a long, n_b long, n_groups long, n_links long, n_group_links long, groups string, "
    "links binary, block long, slot int, pair long, n long"
)
_SCHEMA = pa.schema(
    [(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "int": pa.int32()}[t]) for n, t in map(str.split, _ROWS.split(", "))]
)


def _rows(columns: dict) -> pa.RecordBatch:
    n = len(columns["block"])
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in _SCHEMA], schema=_SCHEMA
    )


def _align_block(aligner: Aligner, words: _Words, keys: list, texts: list[np.ndarray], block: int, digest: bool):
    """Rows of a block's documents, and rows of the pairs of ids that its links hold."""
    words.add(*aligner.align_waiting(), (len(aligner.a_bytes), len(aligner.b_bytes)))
    texts = [t if len(t) and words.numbers[0][t].all() else t[:0] for t in texts]
    every = np.concatenate([np.empty(0, np.int64), *texts])
    sizes = words.links.sizes[every]
    words.uses = np.bincount(every, minlength=len(words.groups)) + np.pad(words.uses, (0, len(words.groups) - len(words.uses)))
    pairs, slots = np.unique(words.links.columns[ranges(words.links.starts[every], sizes)], return_inverse=True)
    yield _rows(
        {"block": np.full(len(pairs), block), "slot": np.arange(len(pairs)), "pair": pairs, "n": np.bincount(slots, minlength=len(pairs))}
    )
    ends = np.cumsum([0, *(int(words.links.sizes[t].sum()) for t in texts)])
    sums = np.array([words.numbers[1:, t].sum(axis=1) for t in texts]).reshape(-1, 4).T
    groups = ("".join(map(words.groups.__getitem__, t.tolist()))[:-1] for t in texts)
    if digest:
        groups = (g and hashlib.sha256(g.encode()).hexdigest() for g in groups)
    slots = slots.astype("<i4")
    yield _rows(
        {
            "block": np.full(len(texts), block),
            "key": keys,
            **dict(zip(("n_a", "n_b", "n_groups", "n_group_links"), sums)),
            "n_links": np.diff(ends),
            "groups": list(groups),
            "links": [slots[start:end].tobytes() for start, end in zip(ends, ends[1:])],
        }
    )


def _add_strengths(table: pa.Table) -> pa.Table:
    """Adds up what is known of each document's links in a block."""
    is_pair = table["slot"].is_valid().to_numpy()
    known, docs = table.filter(pa.array(is_pair)), table.filter(pa.array(~is_pair))
    count, best = np.zeros(known.num_rows, np.int64), np.zeros(known.num_rows, np.int64)
    slot = known["slot"].to_numpy()
    count[slot], best[slot] = known["n"].to_numpy(), known["best"].to_numpy()
    links = [np.frombuffer(x, "<i4") for x in docs["links"].to_pylist()]
    found = {"n_best": [int(best[x].sum()) for x in links], "count_sum": [int(count[x].sum()) for x in links]}
    docs = docs.select(["key", "n_a", "n_b", "n_groups", "n_links", "n_group_links", "groups"])
    for name, values in found.items():
        docs = docs.append_column(name, pa.array(values, pa.int64()))
    return docs


def align_documents(
    docs: DataFrame,
    aligner: Aligner,
    key: str = "doc_id",
    text: str = "text",
    digest: bool = False,
    block_chars: int = 1 << 21,
    most_words: int = 100_000,
) -> DataFrame:
    """One row per document: how its tokens by two tokenizers cover each other.

    Columns: `key` (as a long); n_a and n_b, the numbers of tokens; n_groups;
    n_links, the pairs of overlapping tokens; n_group_links, the pairs that share a
    group; groups, the ids of each group as `a1,a2|b1;a3|b2,b3` (with `digest` their
    SHA-256 in hexadecimal, which is less to send); n_best and count_sum, which say
    how usual the links are. The count of a pair of ids is the number of links of
    all documents between them. count_sum adds the counts of the document's links;
    n_best is the number of links whose pair has the highest count of its b id.

    Null and empty texts, and those that a tokenizer can't spell, have zeros and an
    empty string. Every row is returned, repeated and null keys included.

    Documents are worked on in blocks of `block_chars` characters. A block sends each
    pair of ids once, however often it occurs, and gets its count back. Tasks remember
    words; above `most_words` they forget the rare ones.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(aligner)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Looking for cycles among the many small lists of tokens would take a third of the time.
        gc.disable()
        try:
            yield from align(batches)
        finally:
            gc.enable()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, words = shared.value, _Words()
        tool.forget()
        block, keys, texts, chars = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for k, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                value = value.as_py() or ""
                keys.append(k)
                texts.append(tool.word_numbers(value) if value else np.empty(0, np.int64))
                chars += len(value) + 100
                if chars >= block_chars:
                    yield from _align_block(tool, words, keys, texts, block, digest)
                    block, keys, texts, chars = block + 1, [], [], 0
                    if tool.numbers.known > most_words:
                        tool.keep(words.keep_frequent())
        if keys:
            yield from _align_block(tool, words, keys, texts, block, digest)
        tool.forget()

    rows = staged(docs.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(run, _ROWS), "alignment")
    pairs = rows.where("slot is not null").select("block", "slot", "pair", "n")
    counts = pairs.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("b", F.col("pair").bitwiseAND((1 << 32) - 1))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).cast("int").alias("best"))
    known = pairs.drop("n").join(counts, "pair").select("block", "slot", F.col("count").alias("n"), "best")
    both = rows.where("slot is null").drop("pair", "n").unionByName(known, allowMissingColumns=True)
    numbers = "n_a long, n_b long, n_groups long, n_links long, n_group_links long"
    out = map_groups(both, ["block"], _add_strengths, f"key long, {numbers}, groups string, n_best long, count_sum long")
    return out.withColumnRenamed("key", key)


def token_links(docs: DataFrame, aligner: Aligner, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per pair of tokens that share a group: `key`, the positions (from 0) and ids of both, and
    shared_bytes, which is above 0 where they overlap.
    """
    shared = docs.sparkSession.sparkContext.broadcast(aligner)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = shared.value
        for batch in batches:
            for k, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if not value:
                    continue
                tool.forget()
                tool.numbers.value(PIECE.findall(f" {value}"))
                found = tool.align_waiting()[1]
                pairs = found.group_links()
                a, b = pairs.entry_rows(), pairs.columns
                overlap = found.links.entry_rows() * pairs.width + found.links.columns
                sizes = np.zeros(len(a), np.int64)
                sizes[np.searchsorted(a * pairs.width + b, overlap)] = found.links.values
                columns = [pa.array([k] * len(a), pa.int64()), *map(pa.array, (a, found.a[a], b, found.b[b], sizes))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "a_at", "a_id", "b_at", "b_id", "shared_bytes"])

    rows = docs.select(F.col(key).cast("long"), F.col(text).cast("string"))
    schema = "key long, a_at long, a_id long, b_at long, b_id long, shared_bytes long"
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)
