"""Fetch one document per key from a remote service, as a Spark job.

Keys are spread over ``partitions`` tasks; each task fetches its keys with
a small thread pool (``concurrency``), so the whole job runs at most
``partitions * concurrency`` requests at once, each bounded by
``timeout`` seconds.  Failures are recorded per key (status and error
text) instead of failing the job, so a flaky service costs rows, not the
run; the caller can retry just the failed keys.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = ("key long, url string, status int, body string, error string, "
                "fetched_at timestamp")

Transport = Callable[..., tuple[int, str]]


def http_transport(url: str, timeout: float) -> tuple[int, str]:
    """GET ``url``; returns (status, body)."""
    with urllib.request.urlopen(url, timeout=timeout) as resp:
        return resp.status, resp.read().decode("utf-8")


def _fetch_one(transport: Transport, url: str, timeout: float,
               given: tuple) -> tuple[int | None, str | None, str | None]:
    try:
        status, body = transport(url, timeout, *given)
        return status, body, None
    except urllib.error.HTTPError as e:
        return e.code, None, f"HTTPError: {e}"
    except Exception as e:  # every failure is recorded on its row
        return None, None, f"{type(e).__name__}: {e}"


def fetch_by_key(keys: DataFrame, key_col: str, url_template: str,
                 transport: Transport = http_transport, concurrency: int = 5,
                 timeout: float = 10.0, partitions: int | None = None,
                 on_error: str = "record", given: Sequence[str] = ()) -> DataFrame:
    """One row per distinct key: (key, url, status, body, error, fetched_at).

    ``url_template`` is formatted with ``key=<value>``.  ``on_error`` is
    'record' (failed keys keep a row with the error), 'skip' (failed keys
    give no row) or 'fail' (the first failure fails the job).  ``transport``
    gets the URL, the timeout and the values of the ``given`` columns, such as a
    token for each key.
    """
    if on_error not in ("record", "skip", "fail"):
        raise ValueError(f"on_error must be record, skip or fail, not {on_error!r}")
    distinct = keys.select(F.col(key_col).cast("long").alias("key"), *given).dropDuplicates(["key"])
    if partitions:
        distinct = distinct.repartition(partitions, "key")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for batch in batches:
                urls = [url_template.format(key=int(k)) for k in batch["key"]]
                more = zip(*(batch[c] for c in given)) if given else [()] * len(urls)
                results = list(pool.map(lambda u, g: _fetch_one(transport, u, timeout, g), urls, more))
                if on_error == "fail":
                    failed = [(u, r[2]) for u, r in zip(urls, results) if r[2] is not None]
                    if failed:
                        raise RuntimeError(f"fetch failed for {failed[0][0]}: {failed[0][1]}")
                yield pd.DataFrame({
                    "key": batch["key"].astype("int64"),
                    "url": urls,
                    "status": pd.array([r[0] for r in results], dtype="Int32"),
                    "body": [r[1] for r in results],
                    "error": [r[2] for r in results],
                    "fetched_at": [dt.datetime.now(dt.timezone.utc)] * len(urls),
                })

    fetched = distinct.mapInPandas(run, schema=FETCH_SCHEMA)
    return fetched.where(F.col("error").isNull()) if on_error == "skip" else fetched
