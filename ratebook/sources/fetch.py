"""Fetching bulletins from their publishers' addresses on the executors.

Each (publisher, date) address is requested once, inside ``mapInPandas`` on
the executors, so the requests of a large backfill spread over the cluster.
A request has a timeout; a failure lands a row with a NULL status and body
(a timeout or unreachable host) or with the HTTP status and whatever body came
back. The responses are written once to a landing folder and read back, so a
recomputed plan never fetches again.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratebook import schemas

FETCHED = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("date_valid", T.DateType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("http_status", T.ShortType()),
        T.StructField("body", T.StringType()),
    ]
)

TIMEOUT_SECONDS = 30.0


def http_get(url: str, timeout: float = TIMEOUT_SECONDS) -> tuple[int | None, str | None]:
    """(status, body) of a GET; (None, None) when nothing came back. ``file://`` counts as status 200."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            status = getattr(response, "status", None) or 200
            return int(status), response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as error:
        try:
            body = error.read().decode("utf-8", errors="replace")
        except Exception:
            body = None
        return int(error.code), body
    except (urllib.error.URLError, TimeoutError, OSError, ValueError):
        return None, None


def _fetch_partitions(getter: Callable[[str], tuple[int | None, str | None]], prefix: str):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for source_id, date_valid, url in zip(batch["source_id"], batch["date_valid"], batch["url"]):
                status, body = getter(url)
                day = pd.Timestamp(date_valid).date().isoformat()
                out.append(
                    {
                        "source_id": int(source_id),
                        "date_valid": date_valid,
                        "file_path": f"{prefix}/source={int(source_id)}/date_valid={day}/{uuid.uuid4().hex[:12]}.txt",
                        "landed_at": pd.Timestamp(dt.datetime.now(dt.timezone.utc)),
                        "http_status": status,
                        "body": body,
                    }
                )
            yield pd.DataFrame(out, columns=FETCHED.fieldNames()).astype({"http_status": "Int16"})

    return fetch


def fetch_bulletins(
    urls: DataFrame,
    landing_dir: str,
    getter: Callable[[str], tuple[int | None, str | None]] = http_get,
    parallelism: int | None = None,
) -> DataFrame:
    """Fetch every ``(source_id, date_valid, url)`` on the executors and land the responses once.

    Returns the landed rows in the landing table's schema, read back from ``landing_dir``.
    """
    spark = urls.sparkSession
    n = parallelism or spark.sparkContext.defaultParallelism
    spread = urls.select("source_id", "date_valid", "url").repartition(n, "source_id", "date_valid")
    fetched = spread.mapInPandas(_fetch_partitions(getter, "landing"), FETCHED)
    landed = fetched.select(
        F.xxhash64("file_path").alias("file_id"), *[c for c in schemas.BULLETINS.fieldNames() if c != "file_id"]
    )
    landed.write.parquet(landing_dir)
    return spark.read.schema(schemas.BULLETINS).parquet(landing_dir)


ATTEMPTS = 3


def body_at(url: str | None, getter: Callable[[str], tuple[int | None, str | None]] = http_get, attempts: int = ATTEMPTS) -> str | None:
    """The text that an address serves, unchanged; None if there is no address or it serves nothing.

    No answer and a server's error are asked again, up to ``attempts`` requests in all.
    """
    for _ in range(attempts if url else 0):
        status, body = getter(url)
        if status is not None and status < 500:
            return body if 200 <= status < 300 else None
    return None


def read_bulletins(urls: DataFrame, getter: Callable[[str], tuple[int | None, str | None]] = http_get) -> DataFrame:
    """``body`` of each ``(source_id, date_valid, url)``, read from its address when the table is read, without landing it.

    Only the needed addresses are requested: a filter on publishers or dates is applied before, and a query that leaves
    out ``body`` requests none. Each row of ``urls`` gives one row. An address is asked again each time the
    table is read, so write it down to use it more than once.
    """
    read = F.udf(lambda url: body_at(url, getter), "string", useArrow=True)
    spread = urls.repartition(urls.sparkSession.sparkContext.defaultParallelism, "source_id", "date_valid")
    return spread.select("source_id", "date_valid", read("url").alias("body"))
