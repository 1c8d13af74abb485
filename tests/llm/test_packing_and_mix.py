"""Sequence packing as an exact round trip, and the source mix against its targets."""

from __future__ import annotations

import os
import random
import sys
from collections import Counter

import numpy as np
import pytest
from odd_documents import TEXTS, documents, without_rows
from test_counting_and_rules import random_texts

from examflow.llm import sequence_packing, source_mix


@pytest.fixture(scope="module")
def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], sequence_packing.TOKENIZER_FILE)


def test_packed_pieces_give_every_document_back(spark, word_tokenizer):
    from tokenizers import Tokenizer

    texts = [*TEXTS, "<|endoftext|> x", "İ ΑΣ Σσς é", *random_texts("ab'strelvmd!? \n\té1Σ", 300, 60), *random_texts("the and ", 30, 9000)]
    texts += random_texts("antherié", 60, 200)  # words too long to be merged pair by pair
    library = Tokenizer.from_file(word_tokenizer)
    pieces = sequence_packing.pack_documents(documents(spark, texts).dropDuplicates(["doc_id"]), word_tokenizer, 512).collect()
    back: dict = {}
    places: dict = {}
    for piece in pieces:
        assert len(piece.ids) == 4 * piece.length > 0
        back.setdefault(piece.doc_id, []).append((piece.start, np.frombuffer(piece.ids, "<u4").tolist()))
        places.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for number, text in enumerate(texts):
        parts = sorted(back[number])
        joined = [token for _, ids in parts for token in ids]
        assert [start for start, _ in parts] == np.cumsum([0, *(len(ids) for _, ids in parts)]).tolist()[:-1]
        assert joined == [*library.encode(text or "", add_special_tokens=False).ids, 2], text
    for spans in places.values():
        spans.sort()
        total = sum(length for _, length in spans)
        assert [offset for offset, _ in spans] == np.cumsum([0, *(length for _, length in spans)]).tolist()[:-1]
        assert total <= 512 and total & (total - 1) == 0
    assert sequence_packing.pack_documents(without_rows(spark), word_tokenizer).count() == 0


def test_merging_a_long_word_takes_no_more_calls_than_a_short_one(word_tokenizer):
    tokenizer = sequence_packing.WordTokenizer(word_tokenizer)

    def calls(text: str) -> int:
        seen = []
        before = sys.getprofile()
        sys.setprofile(lambda frame, event, argument: seen.append(event))
        try:
            tokenizer.encode(text)
        finally:
            sys.setprofile(before)
        return sum(event in ("call", "c_call") for event in seen)

    calls("warm")
    assert calls("xylophonistically") == calls("the")


def test_forgotten_words_are_encoded_again(word_tokenizer):
    tokenizer = sequence_packing.WordTokenizer(word_tokenizer)
    text = "The cat, the dog.\n\nA café's 42 <|endoftext|>"
    ids = tokenizer.encode(text)
    tokenizer.forget(3)
    assert list(tokenizer) == ["", "The", "cat,"]
    assert tokenizer.encode(text) == ids == np.array(tokenizer.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_best_filling_is_the_best_subset_sum():
    rng = random.Random(2)
    for _ in range(200):
        counts = {rng.randrange(1, 30): rng.randrange(1, 4) for _ in range(5)}
        capacity = rng.randrange(1, 80)
        sums = {0}
        for length, count in counts.items():
            sums = {s + k * length for s in sums for k in range(count + 1) if s + k * length <= capacity}
        used = sequence_packing.best_filling(counts, capacity)
        assert all(used[length] <= counts[length] for length in used)
        assert sum(length * count for length, count in used.items()) == max(sums)


def test_mix_meets_its_targets_and_reruns_agree(spark):
    rng = random.Random(3)
    texts = ["w " * rng.randrange(1, 90) for _ in range(3000)] + TEXTS
    docs = documents(spark, texts)
    found = source_mix.mix_sources(docs, block_documents=400)
    rows = found.collect()
    assert len(rows) == len(texts) + 2
    by_source: dict = {}
    for row in rows:
        assert 0 <= row.taken <= 3 * row.size and row.taken == row.copies * row.size
        by_source.setdefault(row.source, [row.target, row.source_size, 0])[2] += row.taken
    weights = dict(zip(["a", "b", "é", None], [1, 2, 3, 1], strict=True))
    total = sum(size for _, size, _ in by_source.values())
    level, open_sources = total, dict(by_source)
    targets = {}
    while open_sources:  # share by weight again and again, as the rule is told
        left = total - sum(targets.values())
        share = {s: left * weights[s] / sum(weights[x] for x in open_sources) for s in open_sources}
        over = {s for s in open_sources if share[s] > 3 * by_source[s][1]}
        targets |= {s: 3 * by_source[s][1] for s in over} if over else share
        open_sources = {s: v for s, v in open_sources.items() if s not in over} if over else {}
    for source, (target, size, taken) in by_source.items():
        assert target == pytest.approx(targets[source]) and abs(taken - target) <= max(100, 0.01 * target), (source, size)
    again = source_mix.mix_sources(docs.repartition(7), block_documents=400).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    assert level == total


def test_targets_stop_at_three_times_a_small_source(spark):
    sizes = spark.createDataFrame([(0, "a", 1000), (1, "b", 10), (2, "c", 20), (3, None, 0)], "doc_id long, source string, size long")
    targets = {row.source: row.target for row in source_mix.source_targets(sizes).collect()}
    assert targets == {"a": pytest.approx(940), "b": 30, "c": 60, None: 0}


def test_taken_documents_repeat_and_keep_their_columns(spark):
    docs = documents(spark)
    taken = source_mix.take_mix(docs)
    copies = {row.doc_id: row.copies for row in source_mix.mix_sources(docs).collect()}
    assert taken.columns == docs.columns
    assert {row.doc_id for row in taken.collect()} == {doc_id for doc_id, count in copies.items() if count}
    assert source_mix.take_mix(without_rows(spark)).count() == 0


def test_rows_with_missing_and_shared_ids_meet_the_targets(spark):
    rng = random.Random(9)
    rows = [(rng.choice([None, 1, 2, i]), "w " * rng.randrange(1, 40), rng.choice("ab"), i) for i in range(3000)]
    rows += [(None, "the same row", "a", -1)] * 50
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    taken = source_mix.take_mix(docs).collect()
    sizes, got = Counter(), Counter()
    for rows_of, counts in ((rows, sizes), (taken, got)):
        for _, text, source, _ in rows_of:
            counts[source] += len(text.split())
    total = sum(sizes.values())
    assert got["a"] == pytest.approx(total / 3, abs=100) and got["b"] == pytest.approx(2 * total / 3, abs=100)


def test_settling_keeps_both_sums():
    rng = random.Random(5)
    sizes = [rng.randrange(1, 500) for _ in range(400)]
    chances = [0.37] * 400
    settled = source_mix.settle(chances, sizes, rng)
    assert sum(0 < chance < 1 for chance in settled) <= 2
    assert sum(settled) == pytest.approx(148) and np.dot(settled, sizes) == pytest.approx(np.dot(chances, sizes))
