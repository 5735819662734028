"""Feed sources: JSON feed files bound to the fixed schemas, and fetching feed endpoints.

Feeds arrive either as files (a JSON array per file, or JSON Lines with one record
per line) or as HTTP endpoints returning a JSON array. Files are read with the fixed
schema, never inferred; fields bind by exact key. Endpoints are fetched on the
executors — the URL list is an ordinary DataFrame, so many pages are fetched in
parallel and no body passes through the Spark driver — and the fetched pages then go
through the same page ingestion as stored pages (:mod:`feedsync.sources.pages`).
"""

from __future__ import annotations

import datetime as dt
import sys
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.schemas import MESSAGE_RECORD, USER_DOCUMENT

PAGE_SCHEMA = "url string, fetched_at timestamp, http_status int, body string"


def read_json_feed(spark: SparkSession, path: str, feed: str, json_lines: bool = False) -> DataFrame:
    """Read feed files of 'users' or 'messages' with the fixed record schema.

    Array files (the feeds' native form) cannot be split, so each file is one task;
    for large volumes land the feed as JSON Lines and pass ``json_lines=True``.
    """
    schema = {"users": USER_DOCUMENT, "messages": MESSAGE_RECORD}[feed]
    reader = spark.read.schema(schema).option("mode", "PERMISSIVE")
    if not json_lines:
        reader = reader.option("multiLine", "true")
    return reader.json(path)


def _fetch(batches: Iterator[pd.DataFrame], timeout: float, retries: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for url in batch["url"]:
            status, body = None, None
            for _ in range(retries + 1):
                try:
                    with urllib.request.urlopen(url, timeout=timeout) as resp:
                        status = getattr(resp, "status", None) or 200
                        body = resp.read().decode("utf-8")
                    break
                except urllib.error.HTTPError as err:
                    status, body = err.code, err.read().decode("utf-8", "replace")
                    if err.code < 500 and err.code != 429:
                        break
                except (urllib.error.URLError, OSError):
                    status, body = None, None
            out.append(
                {
                    "url": url,
                    "fetched_at": pd.Timestamp(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)),
                    "http_status": status,
                    "body": body,
                }
            )
        yield pd.DataFrame(out, columns=["url", "fetched_at", "http_status", "body"])


def fetch_pages(urls: DataFrame, timeout: float = 30.0, retries: int = 2) -> DataFrame:
    """Fetch every URL of ``urls.url`` on the executors.

    Returns (url, fetched_at, http_status, body); a page that could not be fetched
    has a NULL status. Server errors and 429 are retried ``retries`` times. Fetching
    is not repeatable, so write the pages out (or checkpoint them) before using them
    more than once — like the stored ``feed_pages`` table.
    """
    return urls.select(F.col("url").cast("string")).mapInPandas(
        lambda it: _fetch(it, timeout, retries), PAGE_SCHEMA
    )


# Python workers receive this module's fetch function by value, so executors do not
# need feedsync installed.
register_pickle_by_value(sys.modules[__name__])
