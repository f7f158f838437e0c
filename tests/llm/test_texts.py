"""Text operators on small made-up rows, against plain versions of the same work."""

from __future__ import annotations

import base64
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tiktoken._educational import bpe_train
from tokenizers import Tokenizer

import corpus_pipeline
from starloom.llm import byte_pairs, near_duplicates, packing
from starloom.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec, read_ranks
from starloom.llm.exact_duplicates import exact_groups
from starloom.llm.near_duplicates import link_sets, near_groups
from starloom.llm.packing import cut_documents, pack_documents, pack_lengths
from starloom.llm.personal_data import find_personal_data, mask_personal_data
from starloom.llm.token_counts import frequent_pieces, token_counter

ODD_TEXTS = [None, "", " ", "\n\n  \t", "a", "Ünïcode 漢字 😀", "don't  stop\n now", "x" * 5000, "<|endoftext|> end",
             "a\x1cb !\x1c!", "tail ", "The same.", "the SAME.", "The same."]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Rows with a NULL id, a repeated row and a column named like a result."""
    rows = [(n, text, 0.5) for n, text in enumerate(ODD_TEXTS)] + [(None, "a", None), (4, "a", 0.5)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score double")


def test_byte_pairs_match_merging_and_round_trip(spark, odd_docs):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        merging = tiktoken.Encoding("merging", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(file.read()),
                                    special_tokens={})
    codec = BytePairCodec(spark, path)
    rows = odd_docs.select("text", codec.encode("text").alias("ids")).withColumn("back", codec.decode("ids")).collect()
    for row in rows:
        assert row.ids == merging.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()


def test_words_are_encoded_once_whatever_marks_follow(monkeypatch):
    encoded, plain = [], byte_pairs.BytePairs.encode_split
    monkeypatch.setattr(byte_pairs.BytePairs, "encode_split",
                        lambda self, split: encoded.append(split) or plain(self, split))
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        memo = byte_pairs._memo(file.read(), SPLIT_PATTERN)
    for piece in (" word", " word,", " word!", " word,"):
        assert memo[piece]
    assert encoded == [" word", ",", "!"]


def test_new_words_are_encoded_together(monkeypatch):
    """Over merges learnt from made-up words, and one token that no merge makes."""
    random.seed(5)
    words = lambda n: " ".join("".join(random.choices("abé", k=random.randint(1, 12))) for _ in range(n))
    ranks = bpe_train(words(300), 320, SPLIT_PATTERN, visualise=None) | {b"xyz": 320}
    merging = tiktoken.Encoding("merging", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    monkeypatch.setattr(byte_pairs, "PAIR_BITS", 6, raising=False)
    monkeypatch.setattr(byte_pairs, "MEMO_SPLITS", 50)
    lines = [b"%s %d" % (base64.b64encode(token), rank) for token, rank in ranks.items()]
    memo = byte_pairs._memo(b"\n".join(lines), SPLIT_PATTERN)
    monkeypatch.setattr(byte_pairs.BytePairs, "encode_split", None)  # one by one
    for _ in range(20):
        texts = ["", words(20), "xyz,xyza", words(20)]
        assert [np.frombuffer(ids, np.int32).tolist() for ids in memo.of_all(texts)] == [
            merging.encode_ordinary(text) for text in texts]


def test_token_counts_match_the_library(spark, odd_docs):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    count = token_counter(spark, path, frequent_pieces(odd_docs, top=3))
    for row in odd_docs.select("text", count("text").alias("n")).collect():
        assert row.n == len(library.encode(row.text or "", add_special_tokens=False))
    assert frequent_pieces(odd_docs.limit(0)) == []


def test_packing_is_gapless_and_whole(spark, odd_docs):
    path = tokenizer_file("byte_bpe_50k.json")
    packed = pack_documents(odd_docs, path, capacity=64, with_ids=True).collect()
    places = defaultdict(list)
    for row in packed:
        places[row.sequence_id].append((row.offset, row.length))
        assert len(row.ids) == row.length <= 64
    for rows in places.values():
        ends = np.cumsum([length for _, length in sorted(rows)])
        assert [offset for offset, _ in sorted(rows)] == [0, *ends[:-1]] and ends[-1] <= 64
    library = Tokenizer.from_file(path)
    long = sorted((row.piece, row.ids) for row in packed if row.doc_id == 7)
    assert sum((ids for _, ids in long), []) == library.encode(ODD_TEXTS[7], add_special_tokens=False).ids + [2]
    assert all(len(ids) == 64 for _, ids in long[1:])
    assert pack_documents(odd_docs.limit(0), path).count() == 0
    assert cut_documents(odd_docs, path).filter("doc_id IS NULL").count() == 1


def test_cut_documents_are_handed_on_bit_by_bit(odd_docs, monkeypatch):
    monkeypatch.setattr(packing, "BYTES_AT_ONCE", 400, raising=False)
    monkeypatch.setattr(type(odd_docs), "mapInArrow", lambda self, function, schema: function)
    cut = cut_documents(odd_docs, tokenizer_file("byte_bpe_50k.json"), with_ids=True)
    texts = pa.RecordBatch.from_pydict({"doc_id": list(range(10)), "text": ["some words " * 30] * 10})
    batches = list(cut(iter([texts])))
    assert [n for batch in batches for n in batch.column(0).to_pylist()] == list(range(10))
    assert max(batch.num_rows for batch in batches) < 10


def test_last_stage_gives_whole_sequences(spark, odd_docs):
    """The result alone is enough to lay down the tokens of every document again."""
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    found = defaultdict(list)
    for row in corpus_pipeline.pack(spark, odd_docs.filter("doc_id <> 4"), "").collect():
        found[row.doc_id].append((row.start, row.ids))
    assert {n: sum((ids for _, ids in sorted(parts)), []) for n, parts in found.items()} == {
        n: library.encode(text or "", add_special_tokens=False).ids + [2] for n, text in enumerate(ODD_TEXTS) if n != 4}


@pytest.mark.parametrize("sizes, fewest", [
    ([6, 4, 5, 5, 7, 3], 3), ([6, 5, 5, 4, 3, 3, 2, 2], 3), ([10] * 4, 4), ([1] * 25, 3), ([6, 6, 6], 3)])
def test_small_packings_are_optimal(sizes, fewest):
    packed = pack_lengths({size: sizes.count(size) for size in sizes}, capacity=10)
    assert sorted(x for lengths, times in packed for x in lengths * times) == sorted(sizes)
    assert sum(times for _, times in packed) == fewest


def test_exact_groups(odd_docs):
    rows = {row.doc_id: row for row in exact_groups(odd_docs).collect()}
    assert (rows[12].keep_id, rows[12].group_size, rows[12].kept) == (11, 3, False)
    assert (rows[0].keep_id, rows[1].keep_id, rows[2].keep_id) == (0, 0, 2)
    assert rows[None].keep_id == 4 and rows[None].group_size == 3
    latest = {row.doc_id: row for row in exact_groups(odd_docs, largest=True).collect()}
    assert latest[11].keep_id == 13 and latest[13].kept
    assert exact_groups(odd_docs.limit(0)).count() == 0


def brute_force(texts: dict[int, str], words: int, percent: int) -> dict[int, int]:
    sets = {}
    for n, text in texts.items():
        found = re.findall(r"[^ \t-\r]+", text.lower())
        sets[n] = {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    root = {n: n for n in texts}
    for a in texts:
        for b in texts:
            same = len(sets[a] & sets[b])
            if a < b and same and 100 * same >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {n: low if r == high else r for n, r in root.items()}
    return root


def test_near_groups_match_brute_force(spark):
    """Made-up texts: one large family with many edits, small ones, and texts alike by chance."""
    random_ = random.Random(5)
    word = lambda: "".join(random_.choice("abcdefgh") for _ in range(4))
    templates = [[word() for _ in range(120)] for _ in range(12)]
    texts = {}
    for n in range(420):
        text = list(templates[0] if n < 300 else templates[n % 12])
        for _ in range(random_.randrange(7)):
            text[random_.randrange(len(text))] = word()
        texts[n] = " ".join(text)
    texts |= {500: "", 501: "two words", 502: "Two  words", 503: "\n"}
    docs = spark.createDataFrame([*texts.items(), (504, None)], "doc_id bigint, text string")
    got = {row.doc_id: row.component_id for row in near_groups(docs, words=4).collect()}
    assert got == brute_force(texts, 4, 80) | {504: 504}
    assert near_groups(docs.limit(0)).count() == 0


def test_only_texts_to_compare_travel(spark):
    texts = spark.range(20_000).select("id", F.xxhash64("id").alias("row"))
    wanted = set(range(0, 20_000, 1_000))
    found = {row.id for row in near_duplicates._some_of(texts, texts.where("id % 1000 = 0").select("row")).collect()}
    assert wanted <= found and len(found) < 1_000


def test_sets_link_through_others():
    sets = [np.arange(n, n + 100, dtype=np.uint64) for n in (0, 10, 20, 500)]
    assert link_sets(sets).tolist() == [0, 0, 0, 3]


def test_personal_data(spark):
    """All numbers and addresses are made up for the test."""
    text = ("Mail jo.b@mail.example.org or jo@x, host 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111, "
            "not 4111111111111112, +1 (858) 555-7280 4111111111111111, IBAN GB82 WEST 1234 5698 7654 32.")
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "9" * 100_000)], "doc_id int, text string")
    rows = {row.doc_id: row.spans for row in find_personal_data(docs).collect()}
    found = [(span.kind, text[span.start:span.end], span.base) for span in rows[1]]
    assert found == [
        ("email", "jo.b@mail.example.org", True), ("ip", "10.0.0.255", True), ("card", "4111 1111 1111 1111", True),
        ("card", "4111111111111111", False), ("phone", "+1 (858) 555-7280", False),
        ("iban", "GB82 WEST 1234 5698 7654 32", False)]
    assert rows[2] == rows[3] == rows[4] == []
    masked = {row.doc_id: row.text for row in mask_personal_data(docs).collect()}
    assert masked[1] == ("Mail [EMAIL] or jo@x, host [IP] not 10.0.0.256, card [CARD], not 4111111111111112, "
                         "[PHONE] [CARD], IBAN [IBAN].")
    assert masked[2] is None and masked[4] == "9" * 100_000


def test_account_numbers_end_by_country_and_context_is_on_both_sides(spark):
    """All numbers are made up for the test or are published examples."""
    texts = {"To GB82 WEST 1234 5698 7654 32 Please pay": ["GB82 WEST 1234 5698 7654 32"],
             "DE89 3704 0044 0532 0130 00 BIC COBADEFF": ["DE89 3704 0044 0532 0130 00"],
             "NO93 8601 1117 947 DE89370400440532013000 5": ["NO93 8601 1117 947", "DE89370400440532013000"],
             "DE89 3704 0044 0532 0130 01 BIC": [],
             "123-45-6789 (social security)": ["123-45-6789"],
             "123-45-6789 (part of the list)": []}
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    for row in find_personal_data(docs).collect():
        assert [row.text[s.start:s.end] for s in row.spans if s.kind in ("iban", "ssn")] == texts[row.text]


def test_masks_cover_what_is_found(spark):
    """All numbers and addresses are made up for the test."""
    texts = {"Her social security number 123-45-6789 is new.": "Her social security number [SSN] is new.",
             "Part 123-45-6789 of the list": "Part 123-45-6789 of the list",
             "😀 a@b.example, SSN 123-45-6789": "😀 [EMAIL], SSN [SSN]",
             "+1 (858) 555-7280 12": "[PHONE]"}
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    assert [row.text for row in mask_personal_data(docs).collect()] == list(texts.values())


def test_extra_columns_stay(odd_docs):
    assert mask_personal_data(odd_docs).columns == odd_docs.columns
    assert odd_docs.filter(F.col("score").isNotNull()).count() == len(ODD_TEXTS) + 1


def test_personal_data_in_very_long_texts(spark):
    """Thousands of numbers and addresses, made up for the test, against a plain search."""
    numbers = ", ".join(str(10 + n % 90) for n in range(20_000))
    mails = " ".join(f"é user{n}@mail{n % 7}.example," for n in range(3_000))
    docs = spark.createDataFrame([(1, numbers), (2, mails)], "doc_id int, text string")
    found = {row.doc_id: [(s.kind, s.start, s.end) for s in row.spans] for row in find_personal_data(docs).collect()}
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    assert found == {1: [], 2: [("email", *match.span()) for match in plain.finditer(mails)]}
    masked = {row.doc_id: row.text for row in mask_personal_data(docs).collect()}
    assert masked == {1: numbers, 2: plain.sub("[EMAIL]", mails)}


def fewest_sequences(sizes: list[int], capacity: int) -> int:
    """The least number of sequences, by trying every place for every piece."""
    best = len(sizes)

    def place(at: int, filled: list[int]) -> None:
        nonlocal best
        if len(filled) >= best:
            return
        if at == len(sizes):
            best = len(filled)
            return
        for i, used in enumerate(filled):
            if used + sizes[at] <= capacity and used not in filled[:i]:
                place(at + 1, [*filled[:i], used + sizes[at], *filled[i + 1:]])
        place(at + 1, [*filled, sizes[at]])

    place(0, [])
    return best


def test_packings_equal_the_best_of_all():
    draw = random.Random(7)
    cases = [([10, 9, 7, 7, 7, 6, 5, 5, 4], 20)]
    for _ in range(3000):
        capacity = draw.choice([10, 20, 50])
        cases.append(([draw.randint(max(1, capacity // 6), capacity // 2) for _ in range(draw.randint(3, 12))], capacity))
    for sizes, capacity in cases:
        packed = pack_lengths(Counter(sizes), capacity)
        assert Counter(size for lengths, times in packed for size in lengths * times) == Counter(sizes)
        assert sum(times for _, times in packed) == fewest_sequences(sizes, capacity), (sizes, capacity)
