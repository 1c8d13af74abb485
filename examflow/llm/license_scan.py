"""License detection by ordered signature rules.

Two layers look at every whole text. The phrase layer counts the places where the
words of a known phrase stand in a row, whatever separates them. The rule layer
runs regular expressions over the neighbourhood of license keywords only; rules
are ordered, and a detection inside the span of a stronger one is suppressed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.scanning import WORD_BYTES, TextBlock, text_blocks
from examflow.tables import read_table

#: Phrases that settle a license wherever their words stand in a row.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Identifier of a license, and how texts write its name (as a regular expression
#: over lower-case words parted by single spaces).
LICENSE_NAMES = {
    "mit": r"mit|expat|x11",
    "apache-2": r"apache(?: software)?(?: license)?(?: version| v)? ?2(?: 0)?",
    "apache-1.1": r"apache(?: software)?(?: license)?(?: version| v)? ?1 1",
    "bsd-2-clause": r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)",
    "bsd-3-clause": r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)",
    "bsd-4-clause": r"(?:bsd 4 clause|4 clause bsd|original bsd)",
    "0bsd": r"(?:0bsd|zero clause bsd)",
    "isc": r"isc",
    "zlib": r"zlib(?: libpng)?",
    "gpl-2": r"(?:gnu )?(?:general public license|gpl)(?: version| v)? ?2(?: 0)?",
    "gpl-3": r"(?:gnu )?(?:general public license|gpl)(?: version| v)? ?3(?: 0)?",
    "lgpl-2.1": r"(?:gnu )?(?:lesser general public license|lgpl)(?: version| v)? ?2 1",
    "lgpl-3": r"(?:gnu )?(?:lesser general public license|lgpl)(?: version| v)? ?3(?: 0)?",
    "agpl-3": r"(?:gnu )?(?:affero general public license|agpl)(?: version| v)? ?3(?: 0)?",
    "gfdl": r"(?:gnu )?(?:free documentation license|gfdl|fdl)(?: version| v)?(?: ?1 [123])?",
    "mpl-1.1": r"(?:mozilla public license|mpl)(?: version| v)? ?1 1",
    "mpl-2": r"(?:mozilla public license|mpl)(?: version| v)? ?2(?: 0)?",
    "epl-1": r"(?:eclipse public license|epl)(?: version| v)? ?1(?: 0)?",
    "epl-2": r"(?:eclipse public license|epl)(?: version| v)? ?2(?: 0)?",
    "cddl-1": r"(?:common development and distribution license|cddl)(?: version| v)?(?: ?1(?: [01])?)?",
    "eupl-1.2": r"(?:european union public licen[cs]e|eupl)(?: version| v)?(?: ?1 2)?",
    "artistic-2": r"artistic license(?: version)? ?2(?: 0)?",
    "boost-1": r"(?:boost software license|bsl)(?: version)? ?1(?: 0)?",
    "unlicense": r"unlicense",
    "wtfpl": r"wtfpl",
    "ofl-1.1": r"(?:sil )?open font license(?: version)?(?: ?1 1)?",
    "odbl": r"(?:open database license|odbl)(?: v?1 0)?",
    "psf-2": r"(?:python software foundation license|psf license)(?: version ?2)?",
    "postgresql": r"postgresql",
    "cc0": r"(?:cc0|cc zero|creative commons zero)(?: v?1 0)?",
    "cc-by-nc-nd": r"(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv\w*)(?: [1-4] \d)?",
    "cc-by-nc-sa": r"(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: [1-4] \d)?",
    "cc-by-nc": r"(?:cc by nc|creative commons attribution non ?commercial)(?: [1-4] \d)?",
    "cc-by-nd": r"(?:cc by nd|creative commons attribution no ?deriv\w*)(?: [1-4] \d)?",
    "cc-by-sa": r"(?:cc by sa|creative commons attribution share ?alike)(?: [1-4] \d)?",
    "cc-by": r"(?:cc by|creative commons attribution)(?: [1-4] \d)?",
}

#: How a text refers to a license, strongest first: priority, score and pattern.
#: ``{name}`` stands for the ways to write its name.
FORMS = (
    (90, 1.00, r"spdx license identifier (?:{name})"),
    (80, 0.98, r"(?:licen[cs]ed|released|distributed|available|published|provided|redistributed) (?:\w+ ){{0,4}}?under (?:the )?(?:terms of )?(?:the )?(?:{name})(?: licen[cs]e)?"),
    (78, 0.97, r"licen[cs]ed (?:\w+ ){{0,3}}?(?:{name}) licen[cs]e"),
    (70, 0.95, r"(?:subject to|governed by|covered by|according to) (?:the )?(?:terms of )?(?:the )?(?:{name})(?: licen[cs]e)?"),
    (60, 0.90, r"(?:sous|unter|bajo) (?:la |der |die )?(?:licence |licencia |lizenz )?(?:{name})(?: lizenz)?"),
    (50, 0.80, r"licen[cs]e (?:is |type )?(?:the )?(?:{name})"),
    (40, 0.70, r"(?:{name}) licen[cs]ed?"),
)

#: Sentences of license texts and notices that name no license: label, priority, score, pattern.
SENTENCES = (
    ("mit", 95, 1.00, r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", 95, 1.00, r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd-2-clause", 94, 0.90, r"redistributions of source code must retain the above copyright notice"),
    ("bsd-3-clause", 95, 0.95, r"neither the name of (?:\w+ ){1,12}?nor the names of its contributors"),
    ("apache-2", 95, 1.00, r"you may not use this file except in compliance with the license"),
    ("zlib", 95, 0.95, r"altered source versions must be plainly marked as such"),
    ("unlicense", 95, 1.00, r"this is free and unencumbered software released into the public domain"),
    ("gpl", 55, 0.80, r"(?:gnu general public license|gnu gpl)"),
    ("lgpl", 56, 0.80, r"gnu (?:lesser|library) general public license"),
    ("agpl", 56, 0.80, r"gnu affero general public license"),
    ("cc-by-nc", 55, 0.85, r"creativecommons org licenses by nc \d"),
    ("cc-by-sa", 55, 0.85, r"creativecommons org licenses by sa \d"),
    ("cc-by", 54, 0.85, r"creativecommons org licenses by \d"),
    ("cc0", 54, 0.85, r"creativecommons org publicdomain zero"),
    ("public-domain", 45, 0.70, r"(?:released|dedicated|placed) (?:in|in ?to) the public domain"),
    ("proprietary", 30, 0.60, r"all rights reserved"),
    ("proprietary", 35, 0.70, r"(?:proprietary and confidential|may not be (?:copied|reproduced|redistributed))"),
)

#: A text without any of these is not looked at by the rules. Punctuation and line ends
#: can leave several spaces between two words.
KEYWORDS = re.compile(
    rb"licen[cs]|lizenz|copyright|spdx|creativecommons|creative +commons|cc +by|cc0|"
    rb"rights +reserved|public +domain|permission|redistribut|unencumbered|confidential|plainly +marked|"
    rb"contributors|may +not +be|gpl|released|distributed|available|published|provided|subject +to|governed|covered +by|according +to|sous |unter |bajo "
)
#: Words on either side of a keyword that the rules read; no rule matches more words in a row.
REACH = 24


class Rule(NamedTuple):
    label: str
    priority: int
    score: float
    pattern: re.Pattern[str]


class Detection(NamedTuple):
    start: int
    end: int
    rule: Rule


@cache
def rules() -> tuple[Rule, ...]:
    """All signature rules, strongest first; of equal priority, the order written above."""
    named = [
        Rule(label, priority, score, re.compile(rf"\b(?:{form.format(name=name)})\b"))
        for priority, score, form in FORMS
        for label, name in LICENSE_NAMES.items()
    ]
    fixed = [Rule(label, priority, score, re.compile(rf"\b(?:{text})\b")) for label, priority, score, text in SENTENCES]
    return tuple(sorted([*fixed, *named], key=lambda rule: -rule.priority))


@cache
def _any_rule() -> re.Pattern[str]:
    """Matches wherever some rule might: a license name or a fixed sentence."""
    names = "|".join(LICENSE_NAMES.values())
    return re.compile(rf"\b(?:{names}|{'|'.join(text for *_, text in SENTENCES)})\b")


def detect(words: str) -> tuple[Detection, ...]:
    """Detections in lower-case words parted by single spaces, in order of place.

    A detection whose span lies within that of an earlier, stronger rule is
    suppressed, and so is a weaker one that overlaps it.
    """
    if not _any_rule().search(words):
        return ()
    found: list[Detection] = []
    for rule in rules():
        for match in rule.pattern.finditer(words):
            start, end = match.span()
            inside = [d for d in found if start < d.end and d.start < end]
            longer = rule.priority == max((d.rule.priority for d in inside), default=-1) and all(
                start <= d.start and d.end <= end and end - start > d.end - d.start for d in inside
            )
            if longer:
                found = [d for d in found if d not in inside]
            if longer or not inside:
                found.append(Detection(start, end, rule))
    return tuple(sorted(found))


def _windows(block: TextBlock, plain: bytes) -> dict[int, list[str]]:
    """By text, the words around its keywords, parted by single spaces; windows that meet are one."""
    hits = np.array([match.start() for match in KEYWORDS.finditer(plain)], np.int64)
    words = np.searchsorted(block.word_ends, hits, "right")
    words = words[words < len(block.word_starts)]
    owners = block.word_owners[words]
    first = np.maximum(words - REACH, block.word_bounds[owners])
    last = np.minimum(words + REACH, block.word_bounds[owners + 1] - 1)
    # Keywords come in order, so a window begins where the one before has ended.
    opens = np.ones(len(words), bool)
    opens[1:] = (first[1:] > last[:-1]) | (owners[1:] != owners[:-1])
    starts = block.word_starts[first[opens]]
    ends = block.word_ends[last[np.append(np.flatnonzero(opens)[1:] - 1, len(words) - 1)]] if len(words) else starts
    windows: dict[int, list[str]] = {}
    for owner, start, end in zip(owners[opens].tolist(), starts.tolist(), ends.tolist(), strict=True):
        windows.setdefault(owner, []).append(" ".join(plain[start:end].decode("utf-8", "replace").split()))
    return windows


_TO_PLAIN = np.where(WORD_BYTES, np.arange(256), 32).astype(np.uint8)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    phrases = {
        label: re.compile(rb"(?<![^ ])" + b" +".join(phrase.encode().split()) + rb"(?![^ ])")
        for phrase, label in PHRASES.items()
    }
    for block in text_blocks(batches, lower=True, separators=~WORD_BYTES):
        plain = _TO_PLAIN[block.data].tobytes()
        count = block.count
        n_base, scores = np.zeros(count, np.int64), np.zeros(count)
        first, last = np.full(count, -1), np.full(count, -1)
        base: list[set[str]] = [set() for _ in range(count)]
        labels: list[set[str]] = [set() for _ in range(count)]
        for label, pattern in phrases.items():
            for match in pattern.finditer(plain):
                at = match.start()
                owner = int(np.searchsorted(block.bounds, at, "right")) - 1
                if match.end() >= block.bounds[owner + 1]:
                    continue
                word = int(np.searchsorted(block.word_starts, at) - block.word_bounds[owner])
                n_base[owner] += 1
                first[owner] = word if first[owner] < 0 else min(first[owner], word)
                last[owner] = max(last[owner], word)
                base[owner].add(label)
                scores[owner] = 1.0
        for owner, windows in _windows(block, plain).items():
            for window in windows:
                for found in detect(window):
                    labels[owner].add(found.rule.label)
                    scores[owner] = max(scores[owner], found.rule.score)
        yield pa.record_batch(
            [
                block.rows.column("doc_id"),
                np.diff(block.word_bounds),
                n_base,
                pa.array(first, mask=first < 0),
                pa.array(last, mask=last < 0),
                pa.array([",".join(sorted(x)) for x in base], pa.string()),
                pa.array([",".join(sorted(x | y)) for x, y in zip(base, labels, strict=True)], pa.string()),
                scores,
            ],
            ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
        )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License labels of every document.

    Returns ``doc_id``, ``n_words``; ``n_base``, ``first_word``, ``last_word`` and
    ``base_labels`` for the places of the known phrases (word positions from 0,
    null without one); ``labels`` with those and the labels of the rules, distinct,
    sorted and joined by commas; and ``score``, the confidence of the strongest
    detection (0 without one). Null and empty texts have no words and no labels.
    One row per row given, repeated rows included; other columns are ignored.
    """
    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(
        _scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of all documents of the dataset."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
