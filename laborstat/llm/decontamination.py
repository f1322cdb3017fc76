"""Finding test items in documents, a few edits apart.

An item of n characters may differ by k edits. Cut into k + 1 pieces, at least
one piece must occur unchanged, so one pass of an automaton over each text finds
every place worth a look; there the edit distance is computed 64 and more
characters at a time by bit-parallel dynamic programming (Myers).
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERROR_RATE = 0.05
# Shorter items must occur unchanged, between the ends of words.
LEAST_CHARS = 40
# Items of fewer words are no evidence inside a longer text: only a text that equals them counts.
LEAST_WORDS = 3
MATCHES = "doc_id long, item_id long, start_char long, end_char long, edits long"


def plain(text: str) -> str:
    """Lower case, one blank between words."""
    return " ".join(text.lower().split())


def closest_end(pattern: str, masks: dict[str, int], text: str, most: int) -> tuple[int, int]:
    """The least edit distance between `pattern` and any part of `text`, and where that part ends.

    Returns `most` + 1 if there is none within `most` edits.
    """
    m = len(pattern)
    full, top = (1 << m) - 1, 1 << (m - 1)
    up, down, distance = full, 0, m
    best, end = most + 1, 0
    for at, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        across = equal | down
        diagonal = (((equal & up) + up) ^ up) | equal
        right_up = down | ~(diagonal | up)
        right_down = up & diagonal
        if right_up & top:
            distance += 1
        elif right_down & top:
            distance -= 1
        right_up = right_up << 1
        right_down = right_down << 1
        up = (right_down | ~(across | right_up)) & full
        down = right_up & across & full
        if distance < best:
            best, end = distance, at
    return best, end


class ItemFinder:
    def __init__(self, items: list[tuple[int, str]], error_rate: float = ERROR_RATE):
        """`items`: id and text; equal ids are fine, items without words match nothing."""
        self.items = [(item, plain(text)) for item, text in items]
        self.whole: dict[str, list[int]] = {}
        self.masks: list[dict[str, int]] = []
        self.budgets: list[int] = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text) in enumerate(self.items):
            masks: dict[str, int] = {}
            self.masks.append(masks)
            budget = int(len(text) * error_rate) if len(text) >= LEAST_CHARS else 0
            self.budgets.append(budget)
            if len(text) < LEAST_CHARS and len(text.split()) < LEAST_WORDS:
                if text:
                    self.whole.setdefault(text, []).append(number)
                continue
            for i, char in enumerate(text):
                masks[char] = masks.get(char, 0) | 1 << i
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:end], []).append((number, start))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        if pieces:
            self.automaton.make_automaton()
        self.searches = bool(pieces)

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """For each item in `text` its number, start, end (of the text in plain form) and edits, at the closest place."""
        text = plain(text)
        for number in self.whole.get(text, ()):
            yield number, 0, len(text), 0
        if not self.searches:
            return
        best: dict[int, tuple[int, int]] = {}
        seen: set[tuple[int, int]] = set()
        for last, (length, places) in self.automaton.iter(text):
            for number, offset in places:
                start = last + 1 - length - offset
                if (number, start) in seen or best.get(number, (1, 0))[0] == 0:
                    continue
                seen.add((number, start))
                item, budget = self.items[number][1], self.budgets[number]
                if len(item) < LEAST_CHARS and text[max(0, start - 1) : start].isalnum() | text[last + 1 : last + 2].isalnum():
                    continue
                low = max(0, start - budget)
                window = text[low : start + len(item) + budget]
                edits, end = closest_end(item, self.masks[number], window, budget)
                if edits <= budget and edits < best.get(number, (budget + 1, 0))[0]:
                    best[number] = edits, low + end
        for number, (edits, end) in best.items():
            item, masks = self.items[number][1], {}
            for i, char in enumerate(reversed(item)):
                masks[char] = masks.get(char, 0) | 1 << i
            # backwards from the end, the closest part begins where the reversed item ends
            reach = text[max(0, end - len(item) - edits) : end][::-1]
            yield number, end - closest_end(item[::-1], masks, reach, edits)[1], end, edits


def _finders(benchmark: DataFrame, error_rate: float, chars_at_once: int) -> Iterator[ItemFinder]:
    """Finders that share the items; a benchmark of more than `chars_at_once` characters takes several."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-total // chars_at_once)
    for n in range(passes):
        share = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n)
        yield ItemFinder([tuple(r) for r in share.collect()], error_rate)


def find_items(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE, chars_at_once: int = 4_000_000
) -> DataFrame:
    """One row for each document and each item of `benchmark` (item_id, text) found in it (see MATCHES).

    An item is found where the text comes within `error_rate` of its length in edits,
    letter case and the width of blanks aside; start_char and end_char count
    characters of that plain form. Items shorter than LEAST_CHARS must occur unchanged and not
    within longer words; those of fewer than LEAST_WORDS words must be the whole text.
    Null and empty texts hold nothing; repeated rows give repeated results. A large
    benchmark is searched for in several passes of bounded size.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = docs.sparkSession.createDataFrame([], MATCHES)
    names = [f.split()[0] for f in MATCHES.split(", ")]
    for finder in _finders(benchmark, error_rate, chars_at_once):
        shared = docs.sparkSession.sparkContext.broadcast((finder.items, error_rate))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own = ItemFinder(*shared.value)
            for batch in batches:
                hits = [
                    (doc, own.items[number][0], *place)
                    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for number, *place in own.find(text.as_py() or "")
                ]
                columns = zip(*hits) if hits else [[] for _ in names]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        found = found.union(rows.mapInArrow(run, MATCHES))
    return found


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE, chars_at_once: int = 4_000_000
) -> DataFrame:
    """The rows of `docs` in which `find_items` finds nothing, unchanged."""
    for finder in _finders(benchmark, error_rate, chars_at_once):
        shared = docs.sparkSession.sparkContext.broadcast((finder.items, error_rate))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own = ItemFinder(*shared.value)
            for batch in batches:
                clean = [next(own.find(text.as_py() or ""), None) is None for text in batch.column("text")]
                yield batch.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
