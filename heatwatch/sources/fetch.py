"""The extract: one HTTP request per listed place per run, landed as rows.

Requests are spread over ``parallelism`` tasks with ``mapInPandas``; each
task calls the fetcher for its places one by one. A failed request becomes a
row with a null status and the error text, and never stops the others. The
service key is appended to the address only inside the task and is removed
from any error text, so it is never stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from heatwatch.functions.urls import DEFAULT_BASE_URL, request_url
from heatwatch.schemas import RESPONSES

# A fetcher takes (url, timeout seconds) and returns (status, body text).
Fetcher = Callable[[str, float], tuple[int, str]]


def http_fetcher(url: str, timeout: float) -> tuple[int, str]:
    """GET ``url`` with the standard library; HTTP errors still return their body."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def _fetch_partitions(fetcher: Fetcher, api_key: str | None, timeout: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for run_id, location_id, url in zip(batch["run_id"], batch["location_id"], batch["url"]):
                full_url = f"{url}&appid={api_key}" if api_key else url
                fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                status, body, error = None, None, None
                try:
                    status, body = fetcher(full_url, timeout)
                except Exception as exc:  # every failure becomes a landed row
                    error = f"{type(exc).__name__}: {exc}"
                    if api_key:
                        error = error.replace(api_key, "***")
                rows.append({
                    "run_id": int(run_id), "location_id": int(location_id),
                    "fetched_at": fetched_at, "status": status, "body": body, "error": error,
                    "landed_at": dt.datetime.now(dt.timezone.utc),
                })
            yield pd.DataFrame(rows, columns=[f.name for f in RESPONSES.fields]).astype(
                {"status": "Int32"})
    return run


def fetch_observations(locations: DataFrame, run_id: int, fetcher: Fetcher | None = None,
                       api_key: str | None = None, base: str = DEFAULT_BASE_URL,
                       timeout: float = 10.0, parallelism: int | None = None) -> DataFrame:
    """One response row per listed place for extract run ``run_id``.

    The result is a side effect of calling the service: land it once (for
    example with ``write.parquet``) and derive everything else from the
    landed copy, because Spark may recompute a lost partition.
    """
    requests = locations.select(F.lit(run_id).cast("long").alias("run_id"), "location_id",
                                request_url("lat", "lon", base).alias("url"))
    if parallelism:
        requests = requests.repartition(parallelism)
    return requests.mapInPandas(_fetch_partitions(fetcher or http_fetcher, api_key, timeout),
                                schema=RESPONSES)
