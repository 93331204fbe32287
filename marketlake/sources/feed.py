"""Fetching the coin price feed over HTTP on executors.

Requests are rows: one per coin history and per numbered slice. They are
spread over tasks and each task makes its requests with the standard
library, in Arrow batches, so the driver never sees a response body. A
task retry repeats its requests, so fetching is at-least-once; materialise
the result once before splitting it into ok and failed responses.

``file://`` URLs stand in for the feed where there is no network: a
readable file is reported as status 200 and a missing one as 404.
"""

from __future__ import annotations

import http.client
import urllib.error
import urllib.request
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions import feed_url

FETCHED = T.StructType(
    [
        T.StructField("coin", T.StringType()),
        T.StructField("slice", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)


def _get(url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return status, resp.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace") if e.fp else None, str(e)
    except urllib.error.URLError as e:
        if url.startswith("file:"):
            return 404, None, str(e.reason)
        return None, None, str(e.reason)
    except (OSError, ValueError, http.client.HTTPException) as e:
        return None, None, str(e) or type(e).__name__


def _fetcher(timeout: float):
    import datetime as dt

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = batch.to_pydict()
            out = {k: [] for k in FETCHED.fieldNames()}
            for coin, slice_, url in zip(cols["coin"], cols["slice"], cols["url"]):
                status, body, error = _get(url, timeout)
                out["coin"].append(coin)
                out["slice"].append(slice_)
                out["url"].append(url)
                out["status"].append(status)
                out["body"].append(body)
                out["error"].append(error)
                out["fetched_at"].append(dt.datetime.now(dt.timezone.utc))
            yield pa.RecordBatch.from_pydict(
                out,
                schema=pa.schema(
                    [
                        ("coin", pa.string()),
                        ("slice", pa.int32()),
                        ("url", pa.string()),
                        ("status", pa.int32()),
                        ("body", pa.string()),
                        ("error", pa.string()),
                        ("fetched_at", pa.timestamp("us", tz="UTC")),
                    ]
                ),
            )

    return run


def feed_requests(coins: DataFrame, base_url: str, slices: int = 9, name_col: str = "name") -> DataFrame:
    """One request row per coin history and per slice 1..``slices`` of every coin."""
    numbered = F.explode(F.array(F.lit(None).cast("int"), *[F.lit(i) for i in range(1, slices + 1)]))
    reqs = coins.select(F.col(name_col).alias("coin")).filter(F.col("coin").isNotNull()).distinct()
    reqs = reqs.select("coin", numbered.alias("slice"))
    return reqs.withColumn("url", feed_url(base_url, F.col("coin"), F.col("slice")))


def fetch_feed(requests: DataFrame, timeout: float = 10.0, tasks: int | None = None) -> DataFrame:
    """GET every request URL on executors, keeping status and body (and the error, if any)."""
    reqs = requests.select("coin", "slice", "url")
    if tasks:
        reqs = reqs.repartition(tasks, "url")
    return reqs.mapInArrow(_fetcher(timeout), FETCHED)
