"""What was known of each day's rates, and when.

Each valid file replaces all that was known of its publisher's day. A record
that stays the same over consecutive files is one version.

The files of a day are numbered in one window, before their records are listed.
All later steps are by publisher, day and more, so that the rows are dealt out
only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.operators import bulletins as B

DAY_KEY = ["source_id", "date_valid"]


def rate_versions(bulletins: DataFrame) -> DataFrame:
    """The rate columns with ``known_from`` and ``known_to``; the latter is NULL for what is known now.

    Of files that landed at the same time, the last by ``file_path`` counts. A code that vanishes and returns starts a new
    version.
    """
    files = B.with_status(B.parse_bulletins(bulletins).drop("body"), "ok")
    day = Window.partitionBy(*DAY_KEY)
    files = files.withColumn("next_at", F.lead("landed_at").over(day.orderBy("landed_at", "file_path")))
    files = files.withColumn("place", F.dense_rank().over(day.orderBy("landed_at")))
    last_of_its_time = F.col("next_at").isNull() | (F.col("next_at") != F.col("landed_at"))
    records = files.where(last_of_its_time).select(*DAY_KEY, "landed_at", "next_at", "place", F.explode("records").alias("r"))
    rates = records.select(*DAY_KEY, *[F.col(f"r.{c}").alias(c) for c in B.RATE_FIELDS], "landed_at", "next_at", "place")
    # Consecutive files with the same record have the same distance between their place and their number among such files.
    alike = Window.partitionBy(*schemas.RATE_COLUMNS).orderBy("place")
    runs = rates.withColumn("run", F.col("place") - F.row_number().over(alike))
    return runs.groupBy(*schemas.RATE_COLUMNS, "run").agg(
        F.min("landed_at").alias("known_from"), F.max_by("next_at", "place").alias("known_to")
    ).drop("run")
