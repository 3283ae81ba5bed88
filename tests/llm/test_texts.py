"""Token counts, piece encoding, benchmark search and quality grades."""

import os
import random

import numpy as np
import pytest
import sentencepiece
import tokenizers

from turnwise.llm.contamination import benchmark_matches, without_contamination
from turnwise.llm.ordinal import fit
from turnwise.llm.piece_bpe import encode_and_decode, read_vocabulary
from turnwise.llm.quality import select_documents
from turnwise.llm.token_counts import count_tokens

ODD = [None, "", " ", "  ", "\n", " a", "a ", "a  b", "a\n b\n\nc", "\t x", "it's we'll", "<|endoftext|> a<|endoftext|>", "</s><s> <unk>", "▁ ▁a", "é𝒳🙂 漢字かな", "\0a \0", "a b c", "x" * 3000, "12345 6_7-8"]


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(2)
    parts = ["the", "The ", " of", "\n", "  ", "ing", "1", "é", "漢", ".", "'s", "_", "▁", "　", "running ", "🙂"]
    return list(enumerate(ODD + ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(300)]))


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts_equal_the_library(spark, odd_texts, folder, name):
    path = os.path.join(folder, name)
    library = tokenizers.Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    docs = spark.createDataFrame([(i, t, 1) for i, t in odd_texts], "doc_id bigint, text string, n_tokens int")
    got = {tuple(r) for r in count_tokens(docs, path).collect()}
    assert got == {(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in odd_texts}


def test_pieces_equal_the_library(spark, odd_texts, folder):
    path = os.path.join(folder, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame(odd_texts, "doc_id bigint, text string")
    got = {r["doc_id"]: (r["ids"], r["decoded"]) for r in encode_and_decode(docs, read_vocabulary(path)).collect()}
    for i, text in odd_texts:
        ids = library.encode(text or "", add_eos=True)
        assert got[i] == (ids, library.decode(ids)), repr(text)


def test_benchmark_texts_are_found_despite_edits(spark):
    rng = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyz    "
    items = ["".join(rng.choice(letters) for _ in range(n)).strip() for n in (60, 200, 400)] + ["short", None, ""]
    swapped = items[1][:50] + "#" + items[1][51:120] + items[1][122:]
    texts = [f"before {items[0].upper()} after", swapped, "x " + items[2][:200], items[2] * 2, None, "", "short", "".join(rng.choice(letters) for _ in range(900))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, item_id string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]): (r["match_start"], r["match_end"], r["edits"]) for r in benchmark_matches(docs, benchmark).collect()}
    assert got == {(0, 0): (7, 7 + len(items[0]), 0), (1, 1): (0, len(swapped), 3), (3, 2): (0, len(items[2]), 0), (6, 3): (0, 5, 0)}
    left = without_contamination(docs, benchmark)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == {2, 4, 5, 7}
    assert benchmark_matches(docs, benchmark.limit(0)).count() == 0


def fewest_edits(item, text):
    """Of ``item`` against any part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        above, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j - 1] + (a != b), above[j] + 1, row[-1] + 1))
    return min(row)


def test_benchmark_search_equals_a_full_alignment(spark):
    rng = random.Random(12)
    items = ["".join(rng.choices("abcdefgh", k=n)) for n in (16, 20, 24, 25, 26, 28, 31, 32, 49, 50, 60, 75, 110)]
    texts = []
    for item in items * 4:
        part = list(item)
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(part))
            part[at : at + 1] = rng.choice(["", "x", part[at] + "x"])
        texts.append("".join([*rng.choices("abcdefgh", k=rng.randrange(40)), *part, *rng.choices("abcdefgh", k=rng.randrange(40))]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]): r["edits"] for r in benchmark_matches(docs, spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")).collect()}
    edits = {(d, i): fewest_edits(item, text) for d, text in enumerate(texts) for i, item in enumerate(items)}
    assert got == {pair: n for pair, n in edits.items() if n <= len(items[pair[1]]) // 25}


def test_short_benchmark_texts_must_be_whole_words(spark):
    items = ["art", "公园", "two words", "x"]
    texts = ["start arts", "the start of art", "我们去公园了", "two  words", "Two\nwords!", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = benchmark_matches(docs, spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string"))
    assert {tuple(r) for r in found.collect()} == {(1, 0, 13, 16, 0), (2, 1, 3, 5, 0), (4, 2, 0, 9, 0)}


def test_repeated_characters_take_no_longer_than_others(spark):
    docs = spark.createDataFrame([(1, "-" * 20_000), (2, "-" * 399 + "+" + "-" * 10_000)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, "-" * 400), (2, "-" * 200 + "=" + "-" * 200)], "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]): r["edits"] for r in benchmark_matches(docs, benchmark).collect()}
    assert got == {(1, 1): 0, (2, 1): 0, (1, 2): 1, (2, 2): 1}


def test_benchmark_texts_are_found_in_upper_case(spark):
    items = ["él añadió así más énfasis según él, ñandú", "ο λόγος του ανθρώπου είναι μεγάλος"]
    docs = spark.createDataFrame([(i, "𝒳É " + "".join(c.upper() for c in t)) for i, t in enumerate(items)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    got = {tuple(r) for r in benchmark_matches(docs, benchmark).collect()}
    assert got == {(i, i, 3, 3 + len(items[i]), 0) for i in range(len(items))}


def test_grades_carry_over_to_unrated_documents(spark):
    rng = random.Random(6)
    plain, good, bad = ([f"{p}{a}{b}word" for a in "abcdefgh" for b in "abcdefgh"] for p in "pgb")
    rows = []
    for i in range(600):
        poor = i % 3 == 0
        rows.append((i, " ".join(rng.choices(plain, k=40) + rng.choices(bad if poor else good, k=6)), poor, "x"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, poor boolean, expected_grade string")
    labels = spark.createDataFrame([(i, int(not poor), 0) for i, _, poor, _ in rows[:400]] + [(None, 1, 1), (3, None, 0)], "doc_id bigint, quality int, toxic int")
    kept = {r["doc_id"] for r in select_documents(docs, labels).where("doc_id >= 400").collect()}
    right = sum((i in kept) != poor for i, _, poor, _ in rows[400:])
    assert right >= 190
    assert select_documents(docs, labels.limit(0)).count() == len(rows)


def test_features_common_in_poor_texts_mark_them():
    rng = np.random.default_rng(8)
    grades = np.repeat([0, 2], [100, 200])
    everywhere, poor = 1000, 1001
    texts = [np.append(rng.choice(900, 20, replace=False), [everywhere, poor][: 2 - grade // 2]) for grade in grades]
    model = fit(np.concatenate(texts), np.cumsum([0, *map(len, texts)]), grades)
    got = model.positions(np.array([everywhere, poor]), np.arange(3))
    assert got[0] == 0 and got[1] < -1


@pytest.mark.parametrize("good, bad", [("worth", "worthless"), ("réeuni", "réeuxment"), ("今天天气很好我们去公园", "今天天气很坏我们去公园"), ("วันนี้อากาศดีมาก", "วันนี้อากาศแย่มาก")])
def test_words_that_begin_alike_are_told_apart(spark, good, bad):
    rng = random.Random(9)
    plain = [f"{a}{b}word" for a in "abcdefgh" for b in "abcdefgh"]
    rows = [(i, " ".join([*rng.choices(plain, k=10), bad if i % 3 == 0 else good])) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(200)], "doc_id bigint, quality int, toxic int")
    assert {r["doc_id"] for r in select_documents(docs, labels).collect()} == {i for i in range(300) if i % 3}
