"""Operators on texts against brute force, on texts made up for these tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import WordPiece

from laborstat.llm import decontamination, near_documents, passages, token_counts, token_files, toxicity

WORDS = [a + b + c for a in ("ba", "ko", "ti", "lu", "re") for b in ("na", "mo", "si", "de") for c in ("x", "r", "l")]


def prose(rnd, n):
    return " ".join(rnd.choices(WORDS, k=n))


def docs_of(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_piece_counts_equal_greedy_matching():
    rnd = random.Random(1)
    for _ in range(50):
        pieces = {"".join(rnd.choices("ab", k=rnd.randint(1, 4))) for _ in range(5)}
        marked = {"##" + "".join(rnd.choices("ab", k=rnd.randint(1, 3))) for _ in range(5)}
        vocabulary = {p: i for i, p in enumerate(["[UNK]", *sorted(pieces | marked)])}
        model = Tokenizer(WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=99))
        counter = token_counts.piece_counter([p.encode() for p in pieces | marked], b"##")
        for _ in range(50):
            word = "".join(rnd.choices("ab", k=rnd.randint(1, 12)))
            assert counter.count(word.encode()) == len(model.encode(word).ids), (vocabulary, word)


def test_token_counts_of_odd_texts(spark):
    counter = token_counts.piece_counter([b"a", b"b", b"ab", b" ", b" ab"])
    docs = docs_of(spark, [(1, None), (2, ""), (3, "ab ab"), (3, "ab ab"), (None, "ab a"), (5, "?")])
    got = token_counts.count_tokens(docs, counter).collect()
    assert [r.n_tokens for r in got] == [0, 0, 2, 2, 3, 1]
    assert token_counts.count_tokens(docs.limit(0), counter).count() == 0


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_encoder_equals_the_library(tokenizer_json):
    rnd, encoder = random.Random(2), token_files.Encoder(tokenizer_json)
    signs = list("ab Z9.'\n\t\r é—\x1c\x85中😀!  ") + ["'ll", "<|endoftext|>", " the"]
    for _ in range(3000):
        text = "".join(rnd.choices(signs, k=rnd.randint(0, 30)))
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == ids, repr(text)


def test_token_files_round_trip(spark, tmp_path, tokenizer_json):
    rnd = random.Random(3)
    rows = [(i % 40, prose(rnd, i)) for i in range(60)] + [(None, "no key"), (7, None), (-5, ""), (9, "twice"), (9, "twice")]
    manifest = token_files.write_token_files(docs_of(spark, rows), tokenizer_json, str(tmp_path), ids_per_file=500)
    assert manifest.count() > 3
    encode = Tokenizer.from_str(tokenizer_json).encode
    want = lambda key: sorted([*encode(t or "", add_special_tokens=False).ids, 0] for k, t in rows if k == key)
    for key in (-5, 0, 7, 9, 39):
        assert sorted(ids.tolist() for ids in token_files.documents_by_key(spark, manifest, key)) == want(key)
    assert token_files.documents_by_key(spark, manifest, 1000) == []
    read = token_files.read_token_files(manifest).orderBy("start").collect()
    assert [r.doc_id for r in read] == sorted((k for k, _ in rows), key=lambda k: (k is not None, k))
    assert [r.start for r in read] == [0, *np.cumsum([r.n_tokens for r in read])[:-1]]
    none = token_files.write_token_files(docs_of(spark, []), tokenizer_json, str(tmp_path))
    assert token_files.read_token_files(none).count() == 0


def near_rows():
    rnd = random.Random(4)
    rows = []
    for family in range(12):
        words = prose(rnd, rnd.choice([3, 5, 40, 120])).split()
        for _ in range(rnd.randint(1, 6)):
            copy = list(words)
            for _ in range(rnd.randint(0, 3)):
                copy[rnd.randrange(len(copy))] = rnd.choice(WORDS)
            rows.append((len(rows), " ".join(copy)))
    return rows + [(900, None), (901, ""), (902, " \n"), (3, rows[3][1]), (None, rows[5][1])]


def jaccard_classes(rows):
    sets = []
    for _, text in rows:
        words = (text or "").split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))})
    n, root = len(rows), list(range(len(rows)))
    near = [[i != j and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) for j in range(n)] for i in range(n)]
    for _ in range(n):
        root = [min([root[i], *(root[j] for j in range(n) if near[i][j])]) for i in range(n)]
    least = {r: min((rows[i][0] for i in range(n) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    return sorted(((rows[i][0], least[root[i]], sum(near[i])) for i in range(n)), key=repr)


def test_near_documents_equal_brute_force(spark):
    rows = near_rows()
    got = near_documents.near_documents(docs_of(spark, rows))
    assert sorted((tuple(r) for r in got.collect()), key=repr) == jaccard_classes(rows)
    assert near_documents.near_documents(docs_of(spark, [])).count() == 0


def test_one_document_of_each_class_stays(spark):
    rows = near_rows()
    docs = docs_of(spark, rows).selectExpr("doc_id", "text", "'x' as node", "1 as class_id")
    kept = near_documents.one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c, _ in jaccard_classes(rows)})


def test_passages_survive_insertions_and_clean_texts_stay(spark):
    rnd = random.Random(5)
    shared = " ".join(f"{w}{rnd.randint(0, 99)}" for w in prose(rnd, 60).split())
    fresh = lambda n: " ".join(f"{w}{rnd.randint(100, 9999)}" for w in prose(rnd, n).split())
    rows = [(1, f"{fresh(30)} {shared} {fresh(9)}"), (2, f"ñé {shared} {fresh(50)}"), (3, fresh(200)), (4, None), (5, "")]
    docs = docs_of(spark, rows)
    found = passages.repeated_passages(docs)
    assert sorted((r.doc_id, r.first_doc_id, r.first) for r in found.collect()) == [(1, 1, True), (2, 1, False)]
    texts = {r.doc_id: r.text for r in passages.without_repeats(docs, found).collect()}
    assert [texts[i] == t for i, t in rows] == [True, False, True, True, True]
    assert len(texts[2]) < len(rows[1][1]) - len(shared) // 2 and texts[2].startswith("ñé")
    assert rows[1][1].split()[-20:] == texts[2].split()[-20:]


def unlike_words(rnd, n):
    return " ".join(f"{w}{rnd.randint(0, 99999)}" for w in prose(rnd, n).split())


def test_each_repeated_passage_stays_in_its_own_first_document(spark):
    rnd = random.Random(9)
    a, b = unlike_words(rnd, 60), unlike_words(rnd, 60)
    docs = docs_of(spark, [(2, b), (5, f"{a} {b}"), (7, a)])
    found = passages.repeated_passages(docs)
    got = sorted((r.doc_id, r.n_words, r.first_doc_id, r.first) for r in found.collect())
    assert got == [(2, 60, 2, True), (5, 60, 2, False), (5, 60, 5, True), (7, 60, 5, False)]
    assert {r.doc_id: r.text.strip() for r in passages.without_repeats(docs, found).collect()} == {2: b, 5: a, 7: ""}


def test_every_shared_passage_is_found_to_the_word(spark):
    rnd, rows, want = random.Random(10), [], []
    for i in range(0, 400, 2):
        n = rnd.choice([24, 25, 26, 40, 51])
        shared = unlike_words(rnd, n)
        for doc_id in (i, i + 1):
            before = unlike_words(rnd, rnd.randint(0, 40)) + f" é{doc_id}\n"
            rows.append((doc_id, f"{before}{shared} {unlike_words(rnd, 30)}"))
            start = len(before.encode())
            want += [(doc_id, start, start + len(shared), n, i)] if n >= 25 else []
    found = passages.repeated_passages(docs_of(spark, rows)).drop("first")
    assert sorted(tuple(r) for r in found.collect()) == want


def test_passages_equal_brute_force_where_they_overlap(spark):
    rnd, width = random.Random(11), 6
    stock = [unlike_words(rnd, 9).split() for _ in range(12)]
    rows = []
    for i in range(60):
        words = [w for part in rnd.choices(stock, k=rnd.randint(0, 5)) for w in part[rnd.randint(0, 3) :]]
        rows.append((i, " ".join(words + ["la"] * rnd.choice([0, 0, 20]))))
    holders = {}
    for i, text in rows:
        words = text.split()
        for at in range(len(words) - width + 1):
            holders.setdefault(tuple(words[at : at + width]), set()).add(i)
    want = []
    for i, text in rows:
        words, last = text.split(), None
        for at in range(len(words) - width + 1):
            docs = holders[tuple(words[at : at + width])]
            first = min(docs) if len(docs) > 1 else None
            if first is not None and first == last:
                want[-1][1] += 1
            elif first is not None:
                want.append([i, width, first])
            last = first
    found = passages.repeated_passages(docs_of(spark, rows), least_words=width)
    assert sorted([r.doc_id, r.n_words, r.first_doc_id] for r in found.collect()) == sorted(want)


def test_edit_distance_equals_the_plain_table():
    rnd = random.Random(6)
    for _ in range(300):
        item, text = ("".join(rnd.choices("abc", k=rnd.randint(1, n))) for n in (12, 30))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            last, row = row, [i]
            for j, b in enumerate(text, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
        masks = {c: sum(1 << i for i, x in enumerate(item) if x == c) for c in set(item)}
        assert decontamination.closest_end(item, masks, text, len(item))[0] == min(row[1:] + [len(item) + 1])


def test_items_are_found_a_few_edits_apart(spark):
    rnd = random.Random(7)
    items = [(i, prose(rnd, 30)) for i in range(5)] + [(5, "yes"), (6, None), (7, "")]
    worn = items[1][1].replace("x", "", 3).upper().replace(" ", "\n  ", 4)
    rows = [(0, f"{prose(rnd, 50)} {items[0][1]} {prose(rnd, 9)}"), (1, worn), (2, prose(rnd, 300)), (3, " Yes "),
            (4, "yes or no"), (5, None), (6, ""), (7, items[2][1][: len(items[2][1]) // 2])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for at_once in (10**6, 200):
        found = decontamination.find_items(docs_of(spark, rows), benchmark, chars_at_once=at_once)
        assert sorted((r.doc_id, r.item_id, r.edits) for r in found.collect()) == [(0, 0, 0), (1, 1, 3), (3, 5, 0)]
        clean = decontamination.drop_contaminated(docs_of(spark, rows), benchmark, chars_at_once=at_once)
        assert [r.doc_id for r in clean.collect()] == [2, 4, 5, 6, 7]
    place = found.where("doc_id = 0").first()
    assert decontamination.plain(rows[0][1])[place.start_char : place.end_char] == items[0][1]
    assert decontamination.find_items(docs_of(spark, rows), benchmark.limit(0)).count() == 0


def test_toxicity_on_held_out_texts(spark):
    rnd = random.Random(8)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0  # "grobian" and its forms stand in for insults
        text = prose(rnd, rnd.choice([8, 60, 300]))
        rows.append((i, f"{text} grobian{rnd.choice(WORDS)} {prose(rnd, 5)}" if toxic else text))
        labels.append((i, int(toxic)))
    docs, known = docs_of(spark, rows), spark.createDataFrame([*labels, (None, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, known.where("doc_id % 5 <> 0 or doc_id is null"))
    odd = docs_of(spark, [(1000, None), (1001, "")])
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs.union(odd), model).collect()}
    right = [(scores[i] >= 0.5) == bool(y) for i, y in labels if i % 5 == 0]
    assert sum(right) >= 0.97 * len(right)
    assert scores[1000] == scores[1001] < 0.5
    assert toxicity.drop_toxic(docs, model).count() == sum(scores[i] < 0.5 for i, _ in labels)
    untrained = toxicity.fit_toxicity(docs, known.limit(0))
    assert {r.toxicity for r in toxicity.score_toxicity(docs.limit(3), untrained).collect()} == {0.5}


def test_toxicity_keeps_the_real_odds_when_one_class_is_thinned(spark):
    # Made up: "grobian" stands in all 100 toxic texts and in 200 of 800 clean ones, so it means toxic one time in three.
    rows = [(i, "ba ko ti grobian" if i < 300 else "ba ko ti") for i in range(900)]
    labels = spark.createDataFrame([(i, int(i < 100)) for i in range(900)], "doc_id long, toxic int")
    docs = docs_of(spark, rows)
    for rows_per_class in (1000, 100):
        model = toxicity.fit_toxicity(docs, labels, rows_per_class=rows_per_class)
        score = toxicity.score_toxicity(docs.where("doc_id = 0"), model).first().toxicity
        assert abs(score - 1 / 3) < 0.1


def test_chunks_resist_insertions():
    rng = np.random.default_rng(6)
    words = rng.integers(0, 1 << 63, 4000).astype(np.uint64)
    moved = np.concatenate([words[:100], rng.integers(0, 1 << 63, 7).astype(np.uint64), words[100:]])
    one, other = (set(passages.chunks(w)[2].tolist()) for w in (words, moved))
    assert 800 < len(one) < 1200 and len(one - other) <= 4


def test_columns_named_like_helpers_stay(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text, 7), (2, text, 8)], "doc_id long, text string, spans int").withColumn("_spans", F.lit(1))
    out = passages.without_repeats(docs, passages.repeated_passages(docs)).collect()
    assert sorted((r.doc_id, r.text, r.spans, r._spans) for r in out) == [(1, text, 7, 1), (2, "", 8, 1)]


def test_short_question_is_found_inside_a_longer_text(spark):
    items = spark.createDataFrame([(1, "Which river runs through Vienna?"), (2, "Vienna"), (3, "the old mill")], "item_id long, text string")
    rows = [(1, "He asked: which river  runs through VIENNA? Nobody knew."), (2, "vienna"), (3, "the old mills, bathe old mill"), (4, "By the old mill.")]
    found = decontamination.find_items(docs_of(spark, rows), items).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(1, 1, 0), (2, 2, 0), (4, 3, 0)]


def test_a_single_pair_is_found_at_a_low_threshold(spark):
    rnd = random.Random(3)
    shared, own = unlike_words(rnd, 300), [unlike_words(rnd, 130) for _ in range(2)]
    rows = [(i, f"{shared} {text}") for i, text in enumerate(own)] + [(i, unlike_words(rnd, 200)) for i in range(2, 60)]
    found = near_documents.near_documents(docs_of(spark, rows), threshold=0.5)
    assert sorted(r.doc_id for r in found.where("n_links > 0").collect()) == [0, 1]


@pytest.mark.parametrize("block", [2, 512])
def test_a_chain_of_neighbours_is_compared_link_by_link(spark, monkeypatch, block):
    monkeypatch.setattr(near_documents, "_BLOCK", block)
    words = unlike_words(random.Random(8), 800).split()
    rows = [(i, " ".join(words[10 * i : 10 * i + 100])) for i in range(70)] + [(100, " ".join(words[:100])), (101, None)]
    docs = docs_of(spark, rows)
    got = near_documents.near_documents(docs)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == jaccard_classes(rows)
    nodes = near_documents._sketches(docs).dropDuplicates(["node"])
    assert 69 <= near_documents.candidate_pairs(nodes, 0.8, near_documents.DEPTH).count() < 4 * 70
