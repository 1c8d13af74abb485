"""Parsing landed ';'-separated files stored one physical line per row.

The landing zone is held as a table of lines ``(file_name, line_no, line)``.
Line 1 of every file is its header, and each file is bound by its own header,
so files that order their columns differently still agree. Parsing stays in
Spark built-ins: lines are joined to their file's header (one row per file,
broadcast by AQE once its size is known), split on separators outside quotes,
and fields are picked by header position with ``array_position``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from examflow.functions.numbers import DIGITS, PLAIN_DECIMAL, PLAIN_INTEGER, parse_typed
from examflow.functions.text import clean_line, has_encoding_damage, split_outside_quotes
from examflow.tables import broadcast_if_small

#: The standard landing header, in order.
LANDING_COLUMNS = [
    "NU_INSCRICAO", "NU_ANO", "TP_FAIXA_ETARIA", "TP_SEXO", "CO_MUNICIPIO_PROVA",
    "NO_MUNICIPIO_PROVA", "SG_UF_PROVA", "TP_PRESENCA_CN", "TP_PRESENCA_CH", "TP_PRESENCA_LC",
    "TP_PRESENCA_MT", "NU_NOTA_CN", "NU_NOTA_CH", "NU_NOTA_LC", "NU_NOTA_MT", "NU_NOTA_REDACAO", "Q006",
]

#: Target type of each landing column; unlisted columns stay text.
LANDING_TYPES = {
    "NU_INSCRICAO": "bigint",
    "NU_ANO": "int",
    "TP_FAIXA_ETARIA": "int",
    "CO_MUNICIPIO_PROVA": "bigint",
    "TP_PRESENCA_CN": "int",
    "TP_PRESENCA_CH": "int",
    "TP_PRESENCA_LC": "int",
    "TP_PRESENCA_MT": "int",
    "NU_NOTA_CN": "double",
    "NU_NOTA_CH": "double",
    "NU_NOTA_LC": "double",
    "NU_NOTA_MT": "double",
    "NU_NOTA_REDACAO": "double",
}

_TYPES = {"int": IntegerType(), "bigint": LongType(), "double": DoubleType(), "string": StringType()}

SCORE_COLUMNS = ["NU_NOTA_CN", "NU_NOTA_CH", "NU_NOTA_LC", "NU_NOTA_MT", "NU_NOTA_REDACAO"]


def landing_schema() -> StructType:
    """The typed schema of parsed landing rows, in header order."""
    return StructType([StructField(c, _TYPES[LANDING_TYPES.get(c, "string")]) for c in LANDING_COLUMNS])


def file_headers(lines: DataFrame) -> DataFrame:
    """(file_name, header) with the header's column names, one row per file."""
    return lines.where(F.col("line_no") == 1).select(
        "file_name", split_outside_quotes(clean_line("line")).alias("header")
    )


def require_headers(lines: DataFrame, columns: Sequence[str]) -> None:
    """Raise unless the header of every landed file names all ``columns``."""
    lacking = F.array_except(F.array(*[F.lit(c) for c in columns]), F.col("header"))
    short = file_headers(lines).select("file_name", lacking.alias("missing")).where(F.size("missing") > 0)
    found = short.orderBy("file_name").limit(5).collect()
    if found:
        raise ValueError("missing required columns: " + "; ".join(f"{r.file_name}: {', '.join(r.missing)}" for r in found))


def bind_fields(lines: DataFrame, columns: Sequence[str] = LANDING_COLUMNS) -> DataFrame:
    """Split every data line and bind its fields to columns by header name.

    Returns ``file_name, line_no, line`` (as landed), ``blank`` (empty once
    cleaned), ``field_count``, ``header_count``, ``accepted`` (non-blank with as
    many fields as the header) and one text column per name in ``columns``
    (NULL when the file's header lacks it or the field is empty).
    """
    data = lines.where(F.col("line_no") > 1).withColumn("text", clean_line("line"))
    # One header row per file: broadcast after a count, so a file holding a
    # third of all lines is never funnelled through one join task.
    joined = data.join(broadcast_if_small(file_headers(lines)), "file_name", "inner").withColumn(
        "fields", split_outside_quotes("text")
    )
    blank = F.col("text") == ""
    field_count = F.size("fields")
    header_count = F.size("header")

    def field(name: str) -> Column:
        pos = F.array_position(F.col("header"), name)
        return F.nullif(F.when(pos > 0, F.get(F.col("fields"), (pos - 1).cast("int"))), F.lit("")).alias(name)

    bound = F.struct(
        blank.alias("blank"),
        field_count.alias("field_count"),
        header_count.alias("header_count"),
        (~blank & (field_count == header_count)).alias("accepted"),
        *[field(c) for c in columns],
    )
    # A one-row generator binds all fields from one evaluation of the split.
    # It also stops later filters on bound columns from being pushed below it,
    # which would substitute the split into the predicate once per reference.
    return joined.select("file_name", "line_no", "line", F.inline(F.array(bound)))


def registration_numbers(lines: DataFrame, name: str) -> DataFrame:
    """All landed lines, with the registration number of each data line as column ``name``.

    The number is read from accepted and rejected lines alike, where the file's header
    has it. Headers, blank lines and fields that are no plain number give NULL.
    """
    headers = broadcast_if_small(
        file_headers(lines).select("file_name", F.array_position("header", "NU_INSCRICAO").cast("int").alias("_at"))
    )
    field = F.get(split_outside_quotes(clean_line("line")), F.col("_at") - 1)
    number = F.when((F.col("line_no") > 1) & (F.col("_at") > 0), F.when(field.rlike(DIGITS), field.try_cast("bigint")))
    return lines.join(headers, "file_name", "left").select(*lines.columns, number.alias(name))


def accepted_rows(bound: DataFrame) -> DataFrame:
    """The rows among bound lines, as untyped text columns with file name and line number."""
    return bound.where("accepted").select("file_name", "line_no", *LANDING_COLUMNS)


def scan_text(lines: DataFrame) -> DataFrame:
    """Accepted data lines as untyped text columns, with file name and line number."""
    return accepted_rows(bind_fields(lines))


def type_columns(text_rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast the landing text columns to their types; malformed numbers become NULL."""
    return text_rows.select(
        *keep, *[parse_typed(F.col(c), LANDING_TYPES.get(c, "string")).alias(c) for c in LANDING_COLUMNS]
    )


def parse_landing(lines: DataFrame, keep_source: bool = False) -> DataFrame:
    """Typed exam records from every accepted landed line (re-deliveries included)."""
    keep = ["file_name", "line_no"] if keep_source else []
    return type_columns(scan_text(lines), keep)


def rejected_lines(bound: DataFrame) -> DataFrame:
    """Non-blank lines among bound ones that are not rows, with their field counts."""
    return bound.where(~F.col("blank") & ~F.col("accepted")).select(
        "file_name", "line_no", "line", "field_count", "header_count"
    )


def inferred_types(text_rows: DataFrame) -> DataFrame:
    """Narrowest of int, bigint, double, string holding every value of each column.

    One aggregate over the accepted rows counts, per column, the values that
    do not fit each numeric type; the result has one row per landing column.
    """
    aggs = []
    for c in LANDING_COLUMNS:
        v = F.col(c)
        plain_int = v.rlike(PLAIN_INTEGER)
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.count_if(v.isNotNull() & ~(plain_int & v.try_cast("int").isNotNull())).alias(f"{c}__i"),
            F.count_if(v.isNotNull() & ~(plain_int & v.try_cast("bigint").isNotNull())).alias(f"{c}__l"),
            F.count_if(v.isNotNull() & ~v.rlike(PLAIN_DECIMAL)).alias(f"{c}__d"),
        ]
    wide = text_rows.agg(*aggs)
    rows = []
    for i, c in enumerate(LANDING_COLUMNS):
        n, bad_i, bad_l, bad_d = (F.col(f"{c}__{s}") for s in "nild")
        dtype = (
            F.when(n == 0, "string")
            .when(bad_i == 0, "int")
            .when(bad_l == 0, "bigint")
            .when(bad_d == 0, "double")
            .otherwise("string")
        )
        rows.append(
            F.struct(
                F.lit(i + 1).alias("ordinal"), F.lit(c).alias("column_name"), dtype.alias("data_type"),
                n.alias("non_null"),
            )
        )
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def validation_reasons(lines: DataFrame) -> DataFrame:
    """Every non-blank data line with the first check it fails (NULL when valid).

    Checks, in order: ``field_count``, ``bad_number`` (a numeric field that is
    not a plain decimal number), ``missing_id``, ``bad_sex`` (not exactly 'M'
    or 'F'), ``bad_score`` (a score outside 0..1000).
    """
    bound = bind_fields(lines).where(~F.col("blank"))
    bad_number = F.lit(False)
    for c, t in LANDING_TYPES.items():
        pattern = PLAIN_DECIMAL if t == "double" else PLAIN_INTEGER
        bad_number = bad_number | (F.col(c).isNotNull() & ~F.coalesce(F.col(c).rlike(pattern), F.lit(False)))
    bad_score = F.lit(False)
    for c in SCORE_COLUMNS:
        s = F.col(c).try_cast("double")
        bad_score = bad_score | F.coalesce((s < 0) | (s > 1000), F.lit(False))
    reason = (
        F.when(~F.col("accepted"), "field_count")
        .when(bad_number, "bad_number")
        .when(F.col("NU_INSCRICAO").isNull(), "missing_id")
        .when(~F.coalesce(F.col("TP_SEXO").isin("M", "F"), F.lit(False)), "bad_sex")
        .when(bad_score, "bad_score")
    )
    return bound.withColumn("reason", reason)


def file_line_stats(lines: DataFrame) -> DataFrame:
    """Per landed file: data lines, accepted rows and encoding-damaged lines.

    Data lines are those after line 1 that are not empty once a trailing
    carriage return is dropped. All counts come from one pass over the lines.
    """
    # A header that was stored twice must not count the lines of its file twice.
    widths = broadcast_if_small(file_headers(lines).groupBy("file_name").agg(F.max(F.size("header")).alias("_width")))
    stripped = F.regexp_replace(F.col("line"), "\r\\z", "")
    text = clean_line("line")
    data = F.col("line_no") > 1
    is_data = data & (stripped != "")
    accepted = data & (text != "") & (F.size(split_outside_quotes(text)) == F.col("_width"))
    return lines.join(widths, "file_name", "left").groupBy("file_name").agg(
        F.count_if(is_data).alias("data_lines"),
        F.count_if(is_data & has_encoding_damage(stripped)).alias("damaged_lines"),
        F.count_if(accepted).alias("accepted"),
    )


def header_drift(lines: DataFrame, expected: Sequence[str] = LANDING_COLUMNS) -> DataFrame:
    """Files whose header differs from ``expected``: moved, missing and extra names."""
    exp = F.array(*[F.lit(c) for c in expected])
    h = F.split(clean_line("line"), ";", -1)
    headers = lines.where(F.col("line_no") == 1).select("file_name", h.alias("h"))
    return headers.where(F.col("h") != exp).select(
        "file_name",
        F.filter("h", lambda x, i: F.array_contains(exp, x) & (F.array_position(exp, x) != i + 1)).alias("moved"),
        F.filter(exp, lambda x: ~F.array_contains(F.col("h"), x)).alias("missing"),
        F.filter("h", lambda x: ~F.array_contains(exp, x)).alias("extra"),
    )
