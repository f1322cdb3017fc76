"""Token ids as raw binary shards with a keyed index.

A shard is two files. The .ids file is nothing but the ids of its documents one
after the other, little-endian, in 16 bits where the vocabulary allows, else 32.
The .index file (NumPy's npz) has the documents' keys and offsets in order and a
minimal perfect hash that leads from a key to its first document in constant
time, with a fingerprint in each slot against keys that the shard does not hold.
Shards follow each other in ascending order of the key.
"""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from laborstat.llm.files import new_file, open_random, open_stream
from laborstat.llm.perfect_hash import PerfectHash, fingerprint
from laborstat.llm.staging import staged
from laborstat.llm.words import WordMemo, parts
from laborstat.sources.tables import new_run_folder

MANIFEST = (
    "part int, file int, ids_path string, index_path string, width int, "
    "first_key long, last_key long, n_docs long, n_ids long"
)


def _byte_chars() -> list[str]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others as characters from U+0100."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Encoder:
    """Encodes whole texts with a byte-level BPE tokenizer, remembering words it has seen.

    The ids are those of `Tokenizer.encode(text, add_special_tokens=False)`. Broadcast
    to the workers, an encoder keeps its memory from task to task.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer_json = tokenizer_json
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        tokenize, chars = self.tokenizer.model.tokenize, _byte_chars()
        code = "H" if self.dtype.itemsize == 2 else "I"

        def spelled(piece: str) -> str:
            if piece.isascii() and piece.isprintable():  # of these, only the blank has another character
                return piece.replace(" ", chars[32])
            return "".join(map(chars.__getitem__, piece.encode()))

        def ids(pieces: list[str]) -> bytes:
            found = [token.id for piece in pieces for token in tokenize(spelled(piece))]
            return struct.pack(f"<{len(found)}{code}", *found)

        self.memo = WordMemo(ids)

    def __reduce__(self):
        return Encoder, (self.tokenizer_json,)

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()
        return b"".join(b"".join(self.memo.values_of(part)) for part in parts(text))


class _ShardWriter:
    def __init__(self, folder: str, dtype: np.dtype):
        self.folder, self.dtype = folder, dtype
        self.path, self.out = new_file(folder, ".ids")
        self.keys: list[int | None] = []
        self.ends: list[int] = [0]

    def add(self, key: int | None, ids: bytes) -> None:
        self.out.write(ids)
        self.keys.append(key)
        self.ends.append(self.ends[-1] + len(ids) // self.dtype.itemsize)

    def close(self) -> tuple[str, str, int | None, int | None, int, int]:
        self.out.close()
        has_key = np.array([k is not None for k in self.keys], bool)
        keys = np.array([k or 0 for k in self.keys], np.int64)
        distinct, first = np.unique(keys[has_key], return_index=True)
        hashed = PerfectHash.build(distinct)
        slots = hashed.slots(distinct)
        record, prints = np.empty(len(distinct), np.int64), np.empty(len(distinct), np.uint32)
        record[slots], prints[slots] = np.flatnonzero(has_key)[first], fingerprint(distinct)
        path, out = new_file(self.folder, ".index")
        packed = io.BytesIO()
        np.savez(
            packed, keys=keys, has_key=has_key, ends=np.array(self.ends, np.int64), record=record, prints=prints,
            words=hashed.words, ranks=hashed.ranks, starts=hashed.starts,
        )
        out.write(packed.getvalue())
        out.close()
        known = keys[has_key]
        bounds = (int(known[0]), int(known[-1])) if len(known) else (None, None)
        return self.path, path, *bounds, len(keys), self.ends[-1]


class Shard:
    """A shard opened for keyed reads."""

    def __init__(self, ids_path: str, index_path: str, width: int):
        with open_stream(index_path) as raw:
            index = np.load(io.BytesIO(raw.read()))
        self.keys, self.has_key, self.ends = index["keys"], index["has_key"], index["ends"]
        self.record, self.prints = index["record"], index["prints"]
        self.hash = PerfectHash(index["words"], index["ranks"], index["starts"])
        self.ids_path, self.dtype = ids_path, np.dtype(f"<u{width}")

    def first_records(self, keys: np.ndarray) -> np.ndarray:
        """The number of the first document of each key, -1 for keys that are not in the shard."""
        slots = self.hash.slots(keys)
        known = slots >= 0
        known[known] = self.prints[slots[known]] == fingerprint(keys[known])
        found = np.full(len(keys), -1, np.int64)
        found[known] = self.record[slots[known]]
        return found

    def read(self, key: int) -> list[np.ndarray]:
        """The ids of every document of `key`: equal keys lie next to each other."""
        at = int(self.first_records(np.array([key]))[0])
        found = []
        if at >= 0:
            with open_random(self.ids_path) as raw:
                while at < len(self.keys) and self.has_key[at] and self.keys[at] == key:
                    size, start = self.dtype.itemsize, int(self.ends[at])
                    found.append(np.frombuffer(raw.read_at((int(self.ends[at + 1]) - start) * size, start * size), self.dtype))
                    at += 1
        return found


def write_token_files(
    docs: DataFrame,
    tokenizer_json: str,
    folder: str,
    end_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
    ids_per_file: int = 1 << 27,
) -> DataFrame:
    """Encodes every text whole, appends `end_id`, and writes the shards below `folder`.

    Returns their manifest (one row per shard, see MANIFEST), itself written to
    the shared folder. Documents lie in ascending order of `key`, those without a
    key first; they can be read in sequence only. Equal keys keep one place each,
    ordered by their texts. Null texts hold `end_id` alone; no documents, no shards.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(Encoder(tokenizer_json))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        end = np.array([end_id], encoder.dtype).tobytes()
        part, number, writer = TaskContext.get().partitionId(), 0, None

        def row() -> pa.RecordBatch:
            ids_path, index_path, first, last, n_docs, n_ids = writer.close()
            values = (part, number, ids_path, index_path, encoder.dtype.itemsize, first, last, n_docs, n_ids)
            return pa.RecordBatch.from_pylist([dict(zip(names, values))], schema)

        for batch in batches:
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                writer = writer or _ShardWriter(folder, encoder.dtype)
                writer.add(k, encoder.encode(t.as_py() or "") + end)
                if writer.ends[-1] >= ids_per_file:
                    yield row()
                    number, writer = number + 1, None
        if writer:
            yield row()

    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(n, kinds[t]) for n, t in (f.split() for f in MANIFEST.split(", "))])
    names = schema.names
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text"))
    ordered = rows.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie").select("key", "text")
    return staged(ordered.mapInArrow(run, MANIFEST), "token-manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """One row per document of the shards: doc_id, start, n_tokens and ids_crc32.

    start counts the ids of all documents before it, in all shards; ids_crc32 is
    the checksum of its ids as little-endian unsigned 32-bit integers.
    """
    earlier = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.withColumn("base", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row["ids_path"], row["index_path"], row["width"])
                known, repeat = np.unique(shard.keys[shard.has_key], return_counts=True)
                first = shard.first_records(known)
                order = np.concatenate([np.flatnonzero(~shard.has_key), *(np.arange(a, a + n) for a, n in zip(first, repeat))])
                sizes, sums = np.diff(shard.ends), np.empty(len(order), np.int64)
                with open_stream(shard.ids_path) as raw:
                    for i, n in enumerate(sizes):
                        ids = np.frombuffer(raw.read(int(n) * shard.dtype.itemsize), shard.dtype)
                        sums[i] = zlib.crc32(ids.astype("<u4").tobytes())
                order = order.astype(np.int64)
                columns = [
                    pa.array(shard.keys[order], pa.int64(), mask=~shard.has_key[order]),
                    pa.array(shard.ends[order] + row["base"], pa.int64()),
                    pa.array(sizes[order], pa.int64()),
                    pa.array(sums[order], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = shards.repartition(max(1, manifest.count()))
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def documents_by_key(spark: SparkSession, manifest: DataFrame, key: int) -> list[np.ndarray]:
    """The ids of every document of one key: the manifest names the shards, their indexes the place."""
    rows = manifest.where(F.lit(key).between(F.col("first_key"), F.col("last_key"))).orderBy("part", "file")
    return [ids for r in rows.toLocalIterator() for ids in Shard(r.ids_path, r.index_path, r.width).read(key)]


def token_folder(spark: SparkSession) -> str:
    return new_run_folder(spark, "tokens")
