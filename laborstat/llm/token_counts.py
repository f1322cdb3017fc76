"""Token counts without tokens: greedy longest-match word pieces in linear time.

The pieces of a vocabulary form a trie. Each node also knows where the search
goes on when the next byte has no branch (its failure link), and how many
pieces are settled by going there. A word is then read once, byte by byte,
adding up settled pieces; the pieces themselves are never built.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborstat.llm.words import WordMemo, parts

NOWHERE = -1


@dataclass
class PieceCounter:
    """The finished automaton. Branches are keyed by node * 256 + byte."""

    branch: dict[int, int]
    fail: list[int]
    settled: list[int]
    at_end: list[int]

    def count(self, word: bytes) -> int:
        """Pieces of `word`; a word that the vocabulary cannot spell counts as one unknown piece."""
        branch, fail, settled = self.branch, self.fail, self.settled
        node = pieces = 0
        for byte in word:
            while (to := branch.get(node * 256 + byte)) is None:
                pieces += settled[node]
                node = fail[node]
                if node == NOWHERE:
                    return 1
            node = to
        return pieces + self.at_end[node] if self.at_end[node] != NOWHERE else 1


def piece_counter(vocabulary: Iterable[bytes], continuation: bytes = b"") -> PieceCounter:
    """Builds the automaton.

    With a `continuation` mark (such as ##), marked pieces go on within a word and
    the others begin one; without a mark every piece does both.
    """
    branch: dict[int, int] = {}
    nodes, ends = 1, set()
    rest = 0  # the root for what follows a settled piece
    if continuation:
        rest, nodes = 1, 2
    for piece in vocabulary:
        inner = bool(continuation) and piece.startswith(continuation)
        node, text = (rest, piece[len(continuation) :]) if inner else (0, piece)
        for byte in text:
            if (to := branch.get(node * 256 + byte)) is None:
                to = branch[node * 256 + byte] = nodes
                nodes += 1
            node = to
        if text:
            ends.add(node)
    children: dict[int, list[tuple[int, int]]] = {}
    for key, to in branch.items():
        children.setdefault(key >> 8, []).append((key & 255, to))
    fail, settled, at_end = [NOWHERE] * nodes, [0] * nodes, [NOWHERE] * nodes
    at_end[0] = at_end[rest] = 0
    queue = deque({0, rest})
    while queue:  # shallow nodes first: a failure link always leads to a shorter string
        parent = queue.popleft()
        for byte, node in children.get(parent, ()):
            queue.append(node)
            if node in ends:
                fail[node], settled[node] = rest, 1
            else:
                z, pieces = fail[parent], settled[parent]
                while z != NOWHERE and (to := branch.get(z * 256 + byte)) is None:
                    pieces += settled[z]
                    z = fail[z]
                if z == NOWHERE:
                    continue
                fail[node], settled[node] = to, pieces
            if at_end[fail[node]] != NOWHERE:
                at_end[node] = settled[node] + at_end[fail[node]]
    return PieceCounter(branch, fail, settled, at_end)


def read_rank_vocabulary(path: str) -> list[bytes]:
    """The pieces of a rank file: on each line a piece in base64 and its rank."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def count_tokens(docs: DataFrame, counter: PieceCounter, text: str = "text") -> DataFrame:
    """Returns doc_id and n_tokens (long) for every row of `docs`.

    The text is cut into words, numbers, signs and blanks by the usual byte-level
    pattern, and each is counted as greedy longest matches. Null and empty texts
    have 0 tokens; repeated rows are counted each. Runs without any shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counter)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = shared.value.count
        memo = WordMemo(lambda pieces: sum(count(p.encode()) for p in pieces))
        for batch in batches:
            n = [sum(sum(memo.values_of(p)) for p in parts(t.as_py() or "")) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64())], ["doc_id", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col(text).cast("string"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long")
