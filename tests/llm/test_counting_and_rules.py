"""Operators that judge each document by itself, against plain Python over the same texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from odd_documents import TEXTS, documents, without_rows

from examflow.llm import bpe, exact_copies, license_scan, quality_rules, token_counts
from examflow.llm.scanning import text_blocks

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
UPPER_TO_LOWER = {code: code + 32 for code in range(65, 91)}


def random_texts(alphabet: str, count: int, length: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randrange(length))) for _ in range(count)]


def rows_by_id(df):
    return {row.doc_id: row for row in df.collect()}


@pytest.fixture(scope="module")
def byte_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)


def test_token_counts_equal_the_library(spark, byte_tokenizer):
    from tokenizers import Tokenizer

    texts = [*TEXTS, "a<|endoftext|>b", *random_texts("ab'strelvmd!? \n\té1Σ日", 400, 60), *random_texts("thand ", 100, 3000)]
    library = Tokenizer.from_file(byte_tokenizer)
    found = token_counts.count_tokens(documents(spark, texts), byte_tokenizer)
    assert found.count() == len(texts) + 2
    rows = rows_by_id(found)
    for number, text in enumerate(texts):
        tokens = len(library.encode(text or "", add_special_tokens=False).ids)
        assert rows[number][1:] == (len((text or "").encode()), tokens, tokens > 512), text
    assert token_counts.count_tokens(without_rows(spark), byte_tokenizer).count() == 0


def test_words_are_counted_right_when_the_states_are_compiled_anew(byte_tokenizer, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(bpe, "MAX_STATES", 40)
    transducer, library = bpe.BpeTransducer(byte_tokenizer), Tokenizer.from_file(byte_tokenizer)
    for word in filter(None, random_texts("antherié", 300, 20)):
        assert transducer.count(word) == len(library.encode(word, add_special_tokens=False).ids), word


def test_repetition_counts_equal_plain_python(spark):
    texts = [*TEXTS, *random_texts("ab \n", 300, 120), *random_texts("xy# ", 50, 400)]
    found = quality_rules.apply_quality_rules(documents(spark, texts))
    assert found.count() == len(texts) + 2
    rows = rows_by_id(found)
    for number, text in enumerate(texts):
        text = text or ""
        words = WORDS.findall(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        expected = (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words),
        )
        assert rows[number][1:7] == expected, text[:80]
        assert not (rows[number].base_failed and rows[number].kept)
    assert quality_rules.apply_quality_rules(without_rows(spark)).count() == 0


def test_divergence_keeps_prose_and_drops_symbol_noise(spark):
    # Prose and noise are made up for the test.
    words = "the garden of a house is in the north and it was for that bird with one cat by the old tree".split()
    rng = random.Random(4)
    prose = [" ".join(rng.choices(words, k=150)).capitalize() + "." for _ in range(40)]
    noise = ["%%% ".join(rng.choices(words, k=150)).upper() + "!!" for _ in range(5)]
    rows = rows_by_id(quality_rules.apply_quality_rules(documents(spark, prose + noise)))
    assert all(rows[number].kept for number in range(40))
    assert not any(rows[number].kept for number in range(40, 45))


#: Plain news prose in languages without a list of common words; written for the test.
OTHER_PROSE = [
    "O presidente da câmara anunciou ontem que as obras da nova ponte começam em março. A travessia vai ligar os dois "
    "bairros mais antigos da cidade e deve ficar pronta em três anos. Os moradores esperam há muito tempo por esta ligação, "
    "porque hoje precisam de dar uma volta de vinte minutos para chegar ao outro lado do rio. O projeto prevê também uma "
    "ciclovia e passeios largos. Segundo a autarquia, metade do dinheiro vem do governo. Alguns comerciantes receiam perder "
    "clientes durante os trabalhos, mas a maioria acredita que a ponte trará mais gente às lojas. A oposição pediu contas "
    "claras e um calendário público das etapas.",
    "Городской совет утвердил план строительства новой библиотеки. Здание появится на месте старого рынка, который закрыли "
    "два года назад. Архитекторы обещают большой читальный зал, детскую комнату и кафе с видом на парк. Работы начнутся "
    "весной и продлятся около двух лет. Жители района давно просили о таком месте, потому что ближайшая библиотека находится "
    "в другом конце города. Часть книг передадут школы и университет. По словам мэра, вход останется бесплатным для всех. "
    "Осенью пройдёт встреча, на которой каждый сможет задать вопросы и предложить название. Деньги на проект выделил "
    "областной бюджет, а мебель изготовит местная фабрика. Первые посетители смогут прийти сюда уже через два года.",
    "Rada miasta zgodziła się wczoraj na budowę nowego dworca autobusowego. Budynek stanie obok stacji kolejowej, dzięki "
    "czemu pasażerowie będą mogli szybko przesiąść się do pociągu. Prace mają ruszyć latem i potrwać półtora roku. Mieszkańcy "
    "od dawna skarżyli się na stary dworzec, w którym brakuje poczekalni i toalet. Projekt przewiduje także parking dla "
    "rowerów oraz niewielki ogród na dachu. Część kosztów pokryje województwo. Kupcy z sąsiednich ulic obawiają się hałasu, "
    "ale liczą na nowych klientów. Burmistrz zapowiedział, że co miesiąc będzie informował o postępach. Jesienią odbędzie się "
    "spotkanie, podczas którego każdy będzie mógł obejrzeć plany i zadać pytania architektom.",
]


@pytest.mark.parametrize("labels", [None, ["pt", "ru", "pl", "en"]])
def test_prose_in_other_languages_is_kept_and_noise_is_not(spark, sf001, labels):
    noise = " ".join("%$#|&*<>"[i % 8] * 3 + str(i * 7919) for i in range(150))
    rows = [(-1 - i, text, labels and labels[i]) for i, text in enumerate([*OTHER_PROSE, noise])]
    corpus = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    judged = quality_rules.apply_quality_rules(corpus.unionByName(spark.createDataFrame(rows, corpus.schema)))
    kept = {row.doc_id: row.kept for row in judged.where("doc_id < 0").collect()}
    assert kept == {-1: True, -2: True, -3: True, -4: False}


def test_js_distance_bounds():
    rows = np.array([[1, 0, 0], [0, 2, 2], [0, 0, 0]])
    assert quality_rules.js_distance(rows, np.array([5, 0, 0])).round(6).tolist()[:2] == [0, 1]


def test_license_phrases_and_rules(spark):
    texts = [
        *TEXTS,
        "Released UNDER the (MIT) License. Also under the MIT license!",
        "Licensed under the Apache License, Version 2.0.",
        "cc-by-nc 4.0 and cc by ncx",
        "under the mit licensed",
        "This work is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "THE END under the mit",
        "license of the cat",
    ]
    rows = rows_by_id(license_scan.scan_licenses(documents(spark, texts)))
    for number, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER_TO_LOWER))
        places = [
            (i, label)
            for phrase, label in license_scan.PHRASES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        starts = [i for i, _ in places]
        base = sorted({label for _, label in places})
        expected = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(base))
        assert rows[number][1:6] == expected, text
        assert set(base) <= set(rows[number].labels.split(",")) | {""} and 0 <= rows[number].score <= 1
    first = len(TEXTS)
    assert [rows[first + k].labels for k in (1, 4, 5, 7)] == ["apache-2", "gpl-3", "bsd-3-clause", ""]
    assert license_scan.scan_licenses(without_rows(spark)).count() == 0


def test_license_keywords_are_found_across_line_ends_and_punctuation(spark):
    texts = ["All rights\r\n * reserved.", "Use it according to the MPL 2.0."]
    rows = rows_by_id(license_scan.scan_licenses(documents(spark, texts)))
    assert [rows[n].labels for n in range(2)] == ["proprietary", "mpl-2"]


def test_license_text_is_found_however_far_its_words_are_apart(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy".replace(" ", "\n" + 400 * " ")
    texts = [grant, "licensed under the GNU Lesser" + 900 * " -" + " General Public License v3", "She licensed the patent to MIT."]
    texts += ["x " * 30 + "license", "license " * 40 + "under terms", "copyright", " license"]
    rows = rows_by_id(license_scan.scan_licenses(documents(spark, texts)))
    assert [rows[n].labels for n in range(len(texts))] == ["mit", "lgpl-3", "", "", "", "", ""]


def test_stronger_license_rule_suppresses_the_one_inside_it():
    found = license_scan.detect("licensed under the gnu lesser general public license version 2 1")
    assert [detection.rule.label for detection in found] == ["lgpl-2.1"]


def test_exact_copies_equal_plain_grouping(spark):
    texts = [*TEXTS, *["Copy ME"] * 40, *["copy me"] * 30]
    docs = documents(spark, texts)
    found = exact_copies.find_copies(docs, fan_in=3).collect()
    groups: dict[str, list] = {}
    for row in docs.collect():
        groups.setdefault((row.text or "").translate(UPPER_TO_LOWER), []).append(row.doc_id)
    expected = sorted(
        (str(i), str(keep := max((x for x in ids if x is not None), default=None)), len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    )
    assert sorted((str(r.doc_id), str(r.keep_id), *r[2:]) for r in found) == expected
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_copies.drop_copies(without_rows(spark)).count() == 0


def test_words_of_a_block_do_not_depend_on_its_neighbours(spark):
    table = documents(spark).drop("set").toArrow()
    one = [h for b in text_blocks(iter(table.to_batches()), block_bytes=1) for h in b.word_hashes.tolist()]
    all_at_once = [h for b in text_blocks(iter(table.to_batches())) for h in b.word_hashes.tolist()]
    assert one == all_at_once


def test_one_row_of_each_text_stays_whatever_its_id(spark):
    rows = [(3, "same text"), (None, "SAME text"), (None, "other"), (3, "third"), (3, "third"), (None, None), (7, "")]
    kept = exact_copies.drop_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, kept)) == sorted(map(str, spark.createDataFrame([(3, "same text"), (None, "other"), (3, "third"), (7, "")], "doc_id long, text string").collect()))
