"""Parquet and CSV I/O with guards against destroying inputs.

Every write replaces its target (whole-table overwrite). An overwrite is not
atomic: if the job fails half-way the old table is gone, and overwriting a
path the job itself reads deletes the input before it is read. So writes
refuse a destination that overlaps any declared source, and callers check
the inputs' headers before the first write. Callers needing isolation write each
run to a new root and switch readers to it afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def qualified(spark: SparkSession, path: str) -> str:
    """The one full spelling of a path that its file system gives it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop_path).toString().rstrip("/")


def paths_overlap(spark: SparkSession, a: str, b: str) -> bool:
    """True when one path is the other or lies inside it, however they are written."""
    a, b = qualified(spark, a), qualified(spark, b)
    return a == b or a.startswith(b + "/") or b.startswith(a + "/")


def check_destination(dst: str, sources: Iterable[str]) -> None:
    spark = SparkSession.active()
    for src in sources:
        if paths_overlap(spark, dst, src):
            raise ValueError(f"refusing to overwrite {dst!r}: it overlaps input {src!r}")


def overwrite_parquet(
    df: DataFrame,
    dst: str,
    sources: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> None:
    """Replace the table at ``dst`` with ``df`` (empty results included)."""
    check_destination(dst, sources)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(dst)


def write_csv(df: DataFrame, dst: str, sep: str = ";", sources: Sequence[str] = ()) -> None:
    """Write ``df`` as delimited text with a header line, replacing ``dst``."""
    check_destination(dst, sources)
    df.write.mode("overwrite").option("header", True).option("sep", sep).csv(dst)


def read_csv(
    spark: SparkSession,
    path: str,
    sep: str = ";",
    encoding: str = "UTF-8",
    schema: StructType | str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read delimited files with a header.

    Without ``schema`` the types are inferred in an extra distributed pass.
    With one, the header is checked against it (``enforceSchema=False``),
    because an explicit schema otherwise binds columns by position.
    Spark accepts ``ISO-8859-1`` but not the alias ``latin1``.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("encoding", encoding)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema).option("enforceSchema", False)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.csv(path)


def csv_to_parquet(
    spark: SparkSession,
    src: str,
    dst: str,
    sep: str = ";",
    encoding: str = "UTF-8",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Convert delimited files to one typed Parquet table and return it, read back."""
    check_destination(dst, [src])
    df = read_csv(spark, src, sep=sep, encoding=encoding, schema=schema)
    overwrite_parquet(df, dst, sources=[src])
    return spark.read.parquet(dst)


#: Missing values in exchange files. Text never reads like this, as its backslashes are doubled.
MISSING = r"\N"


def _escaped(text: Column) -> Column:
    """Text on one line: backslashes doubled, line breaks written as ``\\n`` and ``\\r``."""
    for plain, written in (("\\", r"\\"), ("\n", r"\n"), ("\r", r"\r")):
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def _unescaped(text: Column) -> Column:
    parts = F.transform(
        F.split(text, r"\\\\", -1),
        lambda part: F.replace(F.replace(part, F.lit(r"\n"), F.lit("\n")), F.lit(r"\r"), F.lit("\r")),
    )
    return F.when(text.contains("\\"), F.array_join(parts, "\\")).otherwise(text)


def _on_text(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*[
        change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name) for f in df.schema
    ])


_EXACT = {
    "header": True, "quote": '"', "escape": '"', "nullValue": MISSING,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def export_exchange_files(df: DataFrame, dst: str, sep: str = ";", sources: Sequence[str] = ()) -> None:
    """Write a table as delimited UTF-8 files that give back every value exactly.

    Each file starts with a header. A missing value is ``\\N`` and empty text ``""``. Line
    breaks and backslashes in text are escaped, so a line is a record and large files can
    be read in parts.
    """
    check_destination(dst, sources)
    _on_text(df, _escaped).write.mode("overwrite").options(**_EXACT, sep=sep).csv(dst)


def import_exchange_files(spark: SparkSession, src: str, dst: str, schema: StructType, sep: str = ";") -> DataFrame:
    """Convert files of :func:`export_exchange_files` to a Parquet table and return it, read back.

    A header that differs from the schema, or a value that does not fit its type, fails the job.
    """
    check_destination(dst, [src])
    exact = _EXACT | {"emptyValue": "", "mode": "FAILFAST"}
    overwrite_parquet(_on_text(read_csv(spark, src, sep, schema=schema, options=exact), _unescaped), dst, [src])
    return spark.read.parquet(dst)


def register_views(spark: SparkSession, paths: Mapping[str, str]) -> None:
    """Expose stored tables as named SQL views, for SQL clients and dashboards."""
    for name, path in paths.items():
        spark.read.parquet(path).createOrReplaceTempView(name)
