"""Jobs that compare the booklets of an area: equal standing, and wrong answers that many sheets share."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.operators.common_sets import BITMAP_ROW, maximal_common_sets, pack_bits
from examflow.operators.equating import equipercentile
from examflow.plans.answers import SHEETS_SQL, distinct_sheets, score_answer_sheets
from examflow.session import materialize, workspace
from examflow.sources.files import overwrite_parquet
from examflow.tables import read_table, table_path


def equated_booklet_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each booklet's correct counts as the counts of equal standing on a reference booklet.

    The sheets are written with their equated result, for rankings across booklets.
    """
    sheets = materialize(score_answer_sheets(spark, data_dir).drop("answers"), "scored-sheets")
    kinds = read_table(spark, data_dir, "answer_keys").select("CO_PROVA", "SG_AREA", "TP_LINGUA")
    counts = sheets.groupBy("CO_PROVA", "correct").agg(F.count(F.lit(1)).alias("sheets")).join(kinds, "CO_PROVA")
    scale = materialize(equipercentile(counts, "CO_PROVA", "correct", ["SG_AREA", "TP_LINGUA"]), "equated-scores")
    equated = sheets.join(scale.select("CO_PROVA", "correct", "reference", "equated"), ["CO_PROVA", "correct"])
    sources = [table_path(data_dir, name) for name in ("candidates", "answer_keys")]
    overwrite_parquet(equated, f"{workspace(spark, 'serving')}/equated_sheets", sources)
    return scale


EQUATED_BOOKLET_SCORES_SQL = "WITH " + SHEETS_SQL + """,
scored AS (SELECT CO_PROVA, len(list_filter(range(1, n + 1), lambda i: substr(answers, i, 1) = substr(g, i, 1))) AS x FROM keyed),
counts AS (SELECT CO_PROVA, x, count(*) AS c FROM scored GROUP BY 1, 2),
ranks AS (SELECT *, sum(c) OVER (PARTITION BY CO_PROVA ORDER BY x) - c AS below, sum(c) OVER (PARTITION BY CO_PROVA) AS n FROM counts),
sized AS (SELECT r.*, SG_AREA, TP_LINGUA FROM ranks r JOIN answer_keys USING (CO_PROVA)),
refs AS (SELECT SG_AREA, TP_LINGUA, arg_max(CO_PROVA, (n, -CO_PROVA)) AS ref FROM sized GROUP BY 1, 2)
SELECT s.CO_PROVA, s.x::INT AS correct, s.c AS sheets, f.ref AS reference,
       r.x - 0.5 + ((2 * s.below + s.c) * r.n - 2 * s.n * r.below)::DOUBLE / (2 * s.n * r.c)::DOUBLE AS equated
FROM sized s JOIN refs f ON s.SG_AREA = f.SG_AREA AND s.TP_LINGUA IS NOT DISTINCT FROM f.TP_LINGUA
JOIN ranks r ON r.CO_PROVA = f.ref AND (2 * s.below + s.c) * r.n > 2 * s.n * r.below
            AND (2 * s.below + s.c) * r.n <= 2 * s.n * (r.below + r.c)
"""


# --- wrong answers that many sheets share -----------------------------------------

LETTERS = "ABCDE"
LEAST_SHEETS, LEAST_SHARE = 10, Fraction(1, 40)
#: Sheets of one booklet that a bitmap holds at most.
BITMAP_SHEETS = 1 << 16


def wrong_answer_bitmaps(sheets: DataFrame, keys: DataFrame) -> tuple[DataFrame, int]:
    """Store which sheets give which wrong answer, and tell how many answers there are to give.

    Answer number ``5 * (position - 1) + letter`` is letter 0 to 4 (A to E) at a position of
    the key. ``keys`` has one row per booklet.
    """
    key_of = {row.CO_PROVA: row.TX_GABARITO.encode() for row in keys.select("CO_PROVA", "TX_GABARITO").collect()}
    positions = max(map(len, key_of.values()), default=0)

    def pack(booklet: int, answers: list[bytes]) -> pa.RecordBatch:
        key = np.frombuffer(key_of[booklet], np.uint8)
        given = np.array([text[: len(key)] for text in answers], f"S{positions}").view(np.uint8).reshape(len(answers), -1)
        holds = np.zeros((positions, len(LETTERS), len(answers)), bool)
        for number, letter in enumerate(LETTERS.encode()):
            holds[: len(key), number] = (given[:, : len(key)] == letter).T & (key != letter)[:, None]
        return pack_bits(booklet, holds.reshape(-1, len(answers)))

    def pack_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[bytes]] = defaultdict(list)
        for batch in batches:
            for booklet, answers in zip(batch.column("CO_PROVA").to_pylist(), batch.column("answers").to_pylist(), strict=True):
                waiting[booklet].append(answers.encode("ascii", "replace"))
                if len(waiting[booklet]) == BITMAP_SHEETS:
                    yield pack(booklet, waiting.pop(booklet))
        for booklet, answers in waiting.items():
            yield pack(booklet, answers)

    packed = sheets.select("CO_PROVA", "answers").mapInArrow(pack_all, BITMAP_ROW) if positions else None
    empty = sheets.sparkSession.createDataFrame([], BITMAP_ROW)
    return materialize(packed or empty, "wrong-answers"), positions * len(LETTERS)


def common_wrong_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest sets of wrong answers that many sheets of a booklet share, a sign of a leaked false key."""
    bitmaps, answers = wrong_answer_bitmaps(distinct_sheets(spark, data_dir), read_table(spark, data_dir, "answer_keys"))
    common = maximal_common_sets(bitmaps, answers, lambda sheets: max(LEAST_SHEETS, math.ceil(sheets * LEAST_SHARE)))
    rows = [
        (booklet, [f"{item // len(LETTERS) + 1}{LETTERS[item % len(LETTERS)]}" for item in items], sheets, expected)
        for booklet, items, sheets, expected in common
    ]
    return spark.createDataFrame(rows, "CO_PROVA int, answers array<string>, sheets long, expected double")
