"""Passages that repeat across documents, found whole and to the word.

Texts are cut into chunks of a few words where a gear rolling hash of the last words
is small, so equal passages are cut alike wherever they stand and whatever was
inserted before them. Chunks are compared by digest. Where one stands in several
documents, the match is extended to its exact edges: a passage of `least_words`
words or more is shared where every stretch of `least_words` words in it is, and
only stretches around a repeated chunk have to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborstat.llm.sparse import ranges
from laborstat.llm.staging import staged

LEAST_WORDS = 25
_PART_WORDS = 1 << 18
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Chunks have this many words on average. The rolling hash sees the last four.
_CHUNK_WORDS = 4
_CONTEXT = 4
BLOCKS = "doc_key long, text_key long, number int, chunk long, block long"
STRETCHES = "doc_id long, doc_key long, text_key long, digest long, number int, next int, start int, end int"


def word_places(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words (runs other than ASCII blanks) of a UTF-8 text start and end."""
    data = np.frombuffer(raw, np.uint8)
    blank = np.concatenate([[True], (data == 32) | ((data >= 9) & (data <= 13)), [True]])
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    return edges[::2], edges[1::2]


def word_hashes(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    n = len(starts)
    parts = (raw[starts[i] : ends[min(i + _PART_WORDS, n) - 1]].split() for i in range(0, n, _PART_WORDS))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(parts)), np.uint64, n)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(32))) * _MULTIPLIER


def chunks(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, last word and digest of each chunk that lies between two cuts.

    The digest covers the words that decided the first cut, too.
    The rolling hash shifts by 16 bits and adds the word's hash, so a word has left
    it after four steps. A cut is where it falls into the lowest part of its range.
    """
    rolled = words.copy()
    for i in range(1, _CONTEXT):
        rolled[i:] += words[:-i] << np.uint64(16 * i)
    rolled[: _CONTEXT - 1] = ~np.uint64(0)  # no cut before the hash is full
    cuts = np.flatnonzero(rolled < np.uint64((1 << 64) // _CHUNK_WORDS))
    if len(cuts) < 2:
        return cuts[:0], cuts[:0], words[:0]
    first, last = cuts[:-1] + 1, cuts[1:]
    inside = words[first[0] : last[-1] + 1]
    place = np.arange(len(inside)) - np.repeat(first - first[0], last - first + 1)
    digests = np.add.reduceat(_mixed(inside + place.astype(np.uint64) * _MULTIPLIER), first - first[0])
    digests = _mixed(_mixed(digests) ^ rolled[cuts[:-1]])
    # In the top bits the length, the longest being least: a long chunk seldom repeats by chance.
    short = (63 - np.minimum(last - first, 63)).astype(np.uint64)
    return first, last, short << np.uint64(58) | digests >> np.uint64(6)


def stretch_hashes(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every `width` words in a row, and the digest of the longest chunk within them.

    A chunk counts only if the words that decided its cuts are within the stretch as
    well, so that equal stretches name the same chunk. The few that hold none name
    themselves.
    """
    n = len(words) - width + 1
    if n < 1:
        return words[:0], words[:0]
    hashes = words
    for i in range(1, width):
        hashes = (hashes[:-1] ^ (hashes[:-1] >> np.uint64(31))) * _MULTIPLIER + words[i:]
    hashes = _mixed(hashes)
    first, last, digests = chunks(words)
    low = np.searchsorted(first - _CONTEXT, np.arange(n))
    count = np.searchsorted(last, np.arange(n) + width - 1, side="right") - low
    named, least, size = hashes.copy(), digests, 1
    while size <= count.max():  # least digests of 1, 2, 4, ... chunks in a row
        here = np.flatnonzero((count >= size) & (count < 2 * size))
        named[here] = np.minimum(least[low[here]], least[low[here] + count[here] - size])
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    return hashes, named


def _blocks(hashes: np.ndarray, named: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Neighbouring stretches that name one chunk form a block: the first stretch of each, and the sum of its hashes."""
    first = np.flatnonzero(np.append(True, named[1:] != named[:-1]))
    return first, np.add.reduceat(hashes, first)


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    doc_id, text_key = F.col("doc_id").cast("long"), F.xxhash64(text)
    return docs.select(
        doc_id.alias("doc_id"), F.coalesce(doc_id, text_key).alias("doc_key"), text_key.alias("text_key"), text.alias("text")
    )


def _repeated_chunks(rows: DataFrame, width: int) -> DataFrame:
    """For each text the blocks whose chunk other documents hold too, as an array of twice the number of the
    block's first stretch, plus 1 where the documents continue in unlike ways around the chunk.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text_key, text in zip(*(batch.column(i).to_pylist() for i in range(2)), batch.column(2)):
                raw = text.as_py().encode()
                hashes, named = stretch_hashes(word_hashes(raw, *word_places(raw)), width)
                if len(hashes):
                    first, sums = _blocks(hashes, named)
                    keys = [np.full(len(first), k, np.int64) for k in (key, text_key)]
                    columns = [*keys, first.astype(np.int32), named[first].view(np.int64), sums.view(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    names = [f.split()[0] for f in BLOCKS.split(", ")]
    blocks = staged(rows.select("doc_key", "text_key", "text").mapInArrow(run, BLOCKS), "chunks")
    repeated = (
        blocks.groupBy("chunk")
        .agg(F.min("doc_key").alias("low"), F.max("doc_key").alias("high"), (F.min("block") != F.max("block")).alias("unlike"))
        .where("low <> high")
        .select("chunk", F.col("unlike").cast("int").alias("unlike"))
    )
    # From a table of its own, Spark can split the join where one chunk is very frequent.
    found = blocks.select("doc_key", "text_key", "number", "chunk").join(staged(repeated, "repeated-chunks"), "chunk")
    return found.groupBy("doc_key", "text_key").agg(F.collect_set(F.col("number") * 2 + F.col("unlike")).alias("blocks"))


def _stretches(rows: DataFrame, width: int) -> DataFrame:
    """The stretches that may repeat (see STRETCHES), those of a block in one row if they repeat only together.

    number is that of the first stretch and next the one after the last; start and end count bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(3)):
                raw = text.as_py().encode()
                starts, ends = word_places(raw)
                hashes, named = stretch_hashes(word_hashes(raw, starts, ends), width)
                first, sums = _blocks(hashes, named)
                after = np.append(first[1:], len(hashes))
                marks = np.sort(batch.column(4)[i].values.to_numpy())
                block, unlike = np.searchsorted(first, marks >> 1), (marks & 1).astype(bool)
                whole, parted = block[~unlike], block[unlike]
                single = ranges(first[parted], after[parted] - first[parted])
                number, next_one = np.append(first[whole], single), np.append(after[whole], single + 1)
                columns = [
                    *(pa.array([batch.column(c)[i].as_py()] * len(number), pa.int64()) for c in range(3)),
                    pa.array(np.append(sums[whole], hashes[single]).view(np.int64)),
                    *(pa.array(c, pa.int32()) for c in (number, next_one, starts[number], ends[next_one + width - 2])),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = [f.split()[0] for f in STRETCHES.split(", ")]
    marked = rows.join(_repeated_chunks(rows, width), ["doc_key", "text_key"])
    return marked.select("doc_id", "doc_key", "text_key", "text", "blocks").mapInArrow(run, STRETCHES)


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """One row for each passage of a document that other documents hold as well.

    Columns: doc_id, start_byte and end_byte (in the UTF-8 text), n_words, first_doc_id
    (the smallest doc_id that holds the passage) and first (this document is that one).
    Every passage of at least `least_words` words is found, from its first whole word
    to its last, whatever blanks stand between the words. Where a neighbouring part has
    another first document, it is a passage of its own, and the two may overlap.
    Repeats within one document don't count, and rows with equal doc_id are one
    document. Null and empty texts hold nothing.
    """
    every = staged(_stretches(_keyed(docs), least_words), "stretches")
    repeated = (
        every.groupBy("digest")
        .agg(F.min("doc_key").alias("first_key"), F.max("doc_key").alias("last_key"), F.min("doc_id").alias("first_doc_id"))
        .where("first_key <> last_key")
        .select("digest", "first_doc_id")
    )
    # From a table of its own, Spark can split the join where one passage is very frequent.
    repeated = staged(repeated, "repeated-stretches")
    ordered = Window.partitionBy("doc_key", "text_key").orderBy("number")

    def before(column: str) -> Column:
        return F.lag(column).over(ordered)

    goes_on = (before("next") >= F.col("number")) & before("first_doc_id").eqNullSafe(F.col("first_doc_id"))
    runs = every.join(repeated, "digest").withColumn("opens", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    runs = runs.withColumn("run", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        runs.groupBy("doc_key", "text_key", "run")
        .agg(
            F.first("doc_id").alias("doc_id"), F.min("start").alias("start_byte"), F.max("end").alias("end_byte"),
            (F.max("next") - F.min("number") + least_words - 1).cast("long").alias("n_words"),
            F.first("first_doc_id").alias("first_doc_id"),
        )
        .withColumn("first", F.coalesce(F.col("doc_id") == F.col("first_doc_id"), F.lit(False)))
        .select("doc_id", "start_byte", "end_byte", "n_words", "first_doc_id", "first")
    )


def without_repeats(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """`docs` with every repeated passage cut out of its text, but for the first document that holds it.

    Rows without a doc_id keep their text.
    """
    earlier = Window.partitionBy("doc_id").orderBy("start_byte", "end_byte").rowsBetween(Window.unboundedPreceding, -1)
    done = F.coalesce(F.max("end_byte").over(earlier), F.lit(0))  # passages may overlap
    spans = (
        passages.where("not first and doc_id is not null")
        .select("doc_id", F.greatest("start_byte", done).alias("start_byte"), F.greatest("end_byte", done).alias("end_byte"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start_byte", "end_byte"))).alias("spans"))
    )
    # The documents travel in one column, so that none of theirs can clash with `spans`.
    joined = docs.select(F.struct("*").alias("doc")).join(spans, F.col("doc.doc_id") == spans["doc_id"], "left")
    text = F.col("doc.text")
    raw = text.cast("binary")
    ends = F.concat(F.transform("spans", lambda s: s["start_byte"]), F.array(F.octet_length(text)))
    starts = F.concat(F.array(F.lit(0)), F.transform("spans", lambda s: s["end_byte"]))
    pieces = F.transform(
        F.arrays_zip(starts.alias("a"), ends.alias("b")),
        lambda p: F.substring(raw, p["a"] + 1, p["b"] - p["a"]).cast("string"),
    )
    text = F.when(F.col("spans").isNull(), text).otherwise(F.concat_ws("", pieces))
    return joined.select(*[(text if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns])
