"""Token alignment against a plain comparison of byte ranges. The texts are made up."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from laborstat.llm.alignment import Aligner, align_documents, token_links
from laborstat.llm.sparse import Rows
from laborstat.llm.token_files import _byte_chars

TEXTS = [
    "The quick brown fox, unbelievably, jumped  over it.\n\nTwice!",
    "The quick brown fox",
    "¿Qué pasó mañana? naïve — 東京 🙂 don't  ",
    " leading, trailing ",
    "a\tb　c d 12345",
    "<|endoftext|> and <s> </s> <0x41>",
    "holds a ▁ mark",
    "",
    None,
    " ",
    "\n",
    "x" * 300 + " " * 40 + "y",
    "word " * 3000,
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as one:
        with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as other:
            return one.read(), other.read()


def spans(tokenizer, pieces, text):
    """(id, start, end) of each token of both, or nothing where the bytes differ from the text's."""
    byte_of = {c: bytes([i]) for i, c in enumerate(_byte_chars())}
    target = f" {text}".encode()
    first = tokenizer.encode(f" {text}", add_special_tokens=False)
    a = [(i, b"".join(byte_of[c] for c in t)) for i, t in zip(first.ids, first.tokens)]
    b = []
    for i in pieces.encode(text):
        piece = pieces.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()))
    if b"".join(x for _, x in a) != target or b"".join(x for _, x in b) != target:
        return [], []
    out = []
    for tokens in (a, b):
        at, placed = 0, []
        for i, x in tokens:
            placed.append((i, at, at + len(x)))
            at += len(x)
        out.append(placed)
    return out


def plain_alignment(files, texts):
    tokenizer = Tokenizer.from_str(files[0])
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    cut = [spans(tokenizer, pieces, t) if t else ([], []) for t in texts]
    links, groups = [], []
    for a, b in cut:
        found, j = [], 0
        for i, start, end in a:
            while j and b[j - 1][2] > start:
                j -= 1
            while j < len(b) and b[j][1] < end:
                if b[j][2] > start:
                    found.append((i, b[j][0]))
                j += 1
        links.append(found)
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        parts = []
        for start, end in zip([0, *ends], ends):
            inside = [",".join(str(i) for i, s, e in t if start <= s and e <= end) for t in (a, b)] if len(ends) < 500 else None
            parts.append("|".join(inside) if inside else "")
        groups.append(";".join(parts))
    counts = Counter(pair for found in links for pair in found)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [
        (len(a), len(b), len(g.split(";")) if a else 0, len(found), sum(counts[p] == highest[p[1]] for p in found), sum(counts[p] for p in found), g)
        for (a, b), found, g in zip(cut, links, groups)
    ]


@pytest.mark.parametrize("block_chars,words", [(1 << 22, 150_000), (150, 5)])
def test_alignment_agrees_with_byte_ranges(spark, files, block_chars, words):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, TEXTS[0], None), (1, TEXTS[1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string").repartition(3)
    out = align_documents(docs, Aligner(*files), block_chars=block_chars, most_words=words).collect()
    expected = plain_alignment(files, [r[1] for r in rows])
    assert len(out) == len(rows)
    got = sorted((repr(r.doc_id), r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum) for r in out)
    assert got == sorted((repr(r[0]), *e[:6]) for r, e in zip(rows, expected))
    texts = {r.doc_id: r.groups for r in out}
    assert all(texts[i] == e[6] for i, e in enumerate(expected[:-3]))
    assert texts[6] == texts[7] == texts[8] == "" and texts[5] != ""


def test_digest_and_empty_table(spark, files):
    docs = spark.createDataFrame([(1, "one two"), (2, "")], "doc_id long, text string")
    plain, digest = ({r.doc_id: r.groups for r in align_documents(docs, Aligner(*files), digest=d).collect()} for d in (False, True))
    assert digest[2] == "" and len(digest[1]) == 64 and plain[1].count(";") == 1
    assert align_documents(docs.limit(0), Aligner(*files)).isEmpty()


def test_links_of_tokens(spark, files):
    docs = spark.createDataFrame([(1, TEXTS[2]), (2, None)], "doc_id long, text string")
    rows = token_links(docs, Aligner(*files)).collect()
    n_a, n_b, _, n_links, *_ = plain_alignment(files, [TEXTS[2]])[0]
    assert sum(r.shared_bytes > 0 for r in rows) == n_links <= len(rows)
    assert sum(r.shared_bytes for r in rows) == len(f" {TEXTS[2]}".encode())
    assert {r.a_at for r in rows} == set(range(n_a)) and {r.b_at for r in rows} == set(range(n_b))


def test_sparse_product_agrees_with_a_dense_one():
    rng = np.random.default_rng(1)

    def matrix(rows, width):
        dense = rng.integers(0, 3, (rows, width)) * rng.integers(0, 2, (rows, width))
        r, c = np.nonzero(dense)
        starts = np.concatenate([[0], np.cumsum(np.bincount(r, minlength=rows))])
        return dense, Rows(starts, c, dense[r, c], width)

    (one, x), (other, y) = matrix(7, 5), matrix(5, 9)
    for got, expected in ((x.times(y), one @ other), (x.transposed(), one.T)):
        back = np.zeros_like(expected)
        back[got.entry_rows(), got.columns] = got.values
        assert (back == expected).all()
