"""Keep the municipality summary current as landed files arrive.

A micro-batch may hold any part of the landed files. Headers are stored as they
arrive, and lines wait in a stored table until the header of their file is there.
The lines that can be read are parsed and reduced to per-name partial sums (sex
counts, score sums and counts), written as ``partials/batch_id=<n>``; the summary is
then rebuilt from all partials, which are one row per name per batch. Sums do not
depend on the order in which files arrive. Replaying a batch rewrites its own
partials, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.operators.summaries import SCORE_MEANS
from examflow.sources.landing import parse_landing
from examflow.streaming.feed import feed_source
from examflow.streaming.sinks import run_available

NAME = "NO_MUNICIPIO_PROVA"


def partial_sums(rows: DataFrame) -> DataFrame:
    """Per non-NULL name: exact 'M'/'F' counts and, per score, sum and count of non-NULL values."""
    sex = F.col("TP_SEXO")
    aggs = [F.count_if(sex == "M").alias("count_m"), F.count_if(sex == "F").alias("count_f")]
    for col in SCORE_MEANS:
        aggs += [F.sum(col).alias(f"sum_{col}"), F.count(col).alias(f"n_{col}")]
    return rows.where(F.col(NAME).isNotNull()).groupBy(NAME).agg(*aggs)


def summary_from_partials(partials: DataFrame) -> DataFrame:
    """Combine partial sums into the summary (names with both sexes only)."""
    aggs = [F.sum("count_m").cast("bigint").alias("count_m"), F.sum("count_f").cast("bigint").alias("count_f")]
    for col, out in SCORE_MEANS.items():
        aggs.append(F.try_divide(F.sum(f"sum_{col}"), F.sum(f"n_{col}")).cast("double").alias(out))
    return partials.groupBy(NAME).agg(*aggs).where((F.col("count_m") > 0) & (F.col("count_f") > 0))


def landing_summary_stream(
    spark: SparkSession, folder: str, pattern: str, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Run the stream over landed line files and return the published summary."""
    partials_path, summary_path = f"{root}/partials", f"{root}/municipality_summary"
    headers_path, waiting_path = f"{root}/headers", f"{root}/waiting"

    def readable(batch: DataFrame, batch_id: int) -> DataFrame:
        """Lines whose header has arrived, with those headers; the others are stored to wait."""
        lines = batch.select("file_name", "line_no", "line")
        lines.where("line_no = 1").write.mode("overwrite").parquet(f"{headers_path}/batch_id={batch_id}")
        headers = spark.read.parquet(headers_path).where(F.col("batch_id") <= batch_id).drop("batch_id")
        data = lines.where("line_no > 1")
        if batch_id > 0:
            data = data.unionByName(spark.read.parquet(f"{waiting_path}/batch_id={batch_id - 1}"))
        data.join(headers, "file_name", "left_anti").write.mode("overwrite").parquet(f"{waiting_path}/batch_id={batch_id}")
        return data.join(headers, "file_name", "left_semi").unionByName(headers.dropDuplicates(["file_name"]))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        partial_sums(parse_landing(readable(batch, batch_id))).write.mode("overwrite").parquet(f"{partials_path}/batch_id={batch_id}")
        current = summary_from_partials(spark.read.parquet(partials_path).where(F.col("batch_id") <= batch_id))
        current.write.mode("overwrite").parquet(summary_path)

    run_available(feed_source(spark, folder, pattern, files_per_batch), "append", per_batch, f"{root}/_checkpoints/landing")
    return spark.read.parquet(summary_path)
