"""The per-store REST endpoint: fetching responses once into a landing table, and
turning landed responses into store rows."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sinks.warehouse import Warehouse

# Text fields of one store record in a response body; `index` is a number.
STORE_TEXT_FIELDS = ("address", "longitude", "lat", "locality", "store_code", "staff_numbers",
                     "opening_date", "store_type", "latitude", "country_code", "continent")
STORE_RECORD = "struct<index:bigint," + ",".join(f"{f}:string" for f in STORE_TEXT_FIELDS) + ">"
RESPONSE_SCHEMA = "store_number long, status_code int, body string, fetched_at timestamp"

# (url, headers, timeout) -> (status, body)
Fetch = Callable[[str, Mapping[str, str], float], tuple[int, str | None]]
# (requests with store_number and url, headers) -> responses
Send = Callable[[DataFrame, Mapping[str, str]], DataFrame]


def _is_object(body) -> F.Column:
    """True when the whole body is one JSON object (arrays, scalars, bad JSON: false).

    In brackets, so that text after the object is part of the check.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    return F.coalesce(F.schema_of_variant(F.try_variant_get(parsed, "$[0]", "variant")).startswith("OBJECT")
                      & F.try_variant_get(parsed, "$[1]", "variant").isNull(), F.lit(False))


def good_response(responses: DataFrame, require_store_code: bool = False) -> F.Column:
    ok = (F.col("status_code") == 200) & _is_object(F.col("body"))
    if require_store_code:
        ok = ok & F.coalesce(F.array_contains(F.json_object_keys("body"), "store_code"),
                             F.lit(False))
    return ok


def parse_store_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(store records, failed fetches) from landed responses.

    One record per good response (status 200, body a JSON object): store_number,
    fetched_at and the body's fields, `index` as a number and the rest as the JSON's
    text. Failures are store_number, status_code and fetched_at of the other responses.
    """
    good = good_response(responses)
    record = F.from_json("body", STORE_RECORD)
    stores = (responses.filter(good)
                       .select("store_number", "fetched_at", record.alias("_r"))
                       .select("store_number", "fetched_at", "_r.*"))
    failed = responses.filter(~good).select("store_number", "status_code", "fetched_at")
    return stores, failed


def latest_store_rows(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(raw store rows, unanswered stores) from landed responses.

    Per store number, the good response (carrying a store_code) with the latest
    fetched_at gives one raw store row with the snapshot's columns. Store numbers
    without a good response are returned with the status of their latest fetch.
    """
    good = good_response(responses, require_store_code=True)
    record = F.from_json("body", STORE_RECORD)
    latest = (responses.filter(good)
                       .groupBy("store_number")
                       .agg(F.max_by(record, F.col("fetched_at")).alias("_r")))
    rows = latest.select("_r.*")
    last = (responses.groupBy("store_number")
                     .agg(F.max_by("status_code", "fetched_at").alias("last_status"),
                          F.max("fetched_at").alias("last_fetched_at")))
    unanswered = last.join(latest.select("store_number"), "store_number", "left_anti")
    return rows, unanswered


def over_http(timeout: float = 10.0, fetch: Fetch | None = None) -> Send:
    """Send each request from the task that holds it.

    `fetch(url, headers, timeout) -> (status, body)` defaults to urllib.
    """
    get = fetch or _http_get

    def send(requests: DataFrame, headers: Mapping[str, str]) -> DataFrame:
        sent = dict(headers)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                out = []
                for number, url in zip(batch["store_number"], batch["url"], strict=True):
                    status, body = get(url, sent, timeout)
                    out.append((number, int(status), body, pd.Timestamp.now(tz="UTC")))
                yield pd.DataFrame(out, columns=["store_number", "status_code", "body", "fetched_at"])

        return requests.mapInPandas(run, RESPONSE_SCHEMA)
    return send


def from_recordings(recordings: DataFrame) -> Send:
    """Answer from recorded exchanges (url, request_headers, status_code, body).

    For trial runs without the endpoint. Headers are compared as JSON objects; a request that
    was not recorded gets status 404 and an empty body.
    """
    def entries(headers) -> F.Column:
        return F.array_sort(F.map_entries(F.from_json(headers, "map<string,string>")))

    def send(requests: DataFrame, headers: Mapping[str, str]) -> DataFrame:
        sent = entries(F.lit(json.dumps(dict(headers))))
        answers = recordings.where(entries(F.col("request_headers")) == sent).select(
            "url", "status_code", "body")
        return requests.join(answers, "url", "left").select(
            "store_number", F.coalesce("status_code", F.lit(404)).cast("int").alias("status_code"),
            F.when(F.col("status_code").isNull(), "").otherwise(F.col("body")).alias("body"),
            F.current_timestamp().alias("fetched_at"))
    return send


def fetch_store_responses(spark: SparkSession, store_count: int, base_url: str,
                          headers: Mapping[str, str] | None = None, partitions: int = 8,
                          send: Send | None = None) -> DataFrame:
    """Fetch base_url/0 .. base_url/(store_count - 1), one request per store, in parallel.

    Requests are spread over `partitions` tasks, which bounds the concurrency against
    the endpoint. Re-running a plan built on this DataFrame fetches again, so land the
    result once, as `land_store_responses` does.
    """
    url = F.concat(F.lit(base_url.rstrip("/") + "/"), F.col("id").cast("string"))
    requests = spark.range(0, store_count, numPartitions=partitions).select(
        F.col("id").alias("store_number"), url.alias("url"))
    return (send or over_http())(requests, headers or {})


def _http_get(url: str, headers: Mapping[str, str], timeout: float) -> tuple[int, str | None]:
    import urllib.error
    import urllib.request

    request = urllib.request.Request(url, headers=dict(headers))
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")
    except (urllib.error.URLError, TimeoutError) as err:
        return 0, json.dumps({"error": str(err)})


def store_count_from(body: str, key: str = "number_of_stores", default: int = 451) -> int:
    """The store count from the count endpoint's JSON body; `default` if the key is absent."""
    return int(json.loads(body).get(key, default))


def fetch_store_count(spark: SparkSession, count_url: str, headers: Mapping[str, str] | None = None,
                      send: Send | None = None) -> int:
    """How many stores the endpoint reports; any status but 200 is an error."""
    request = spark.createDataFrame([(None, count_url)], "store_number long, url string")
    answer = (send or over_http())(request, headers or {}).first()
    if answer.status_code != 200:
        raise RuntimeError(f"{count_url} answered with status {answer.status_code}")
    return store_count_from(answer.body)


def land_store_responses(warehouse: Warehouse, run_id: str, count_url: str, base_url: str,
                         headers: Mapping[str, str] | None = None,
                         table: str = "store_api_responses", partitions: int = 8,
                         send: Send | None = None) -> DataFrame:
    """Fetch every store once per run and land the responses as a warehouse table.

    A run that already landed its responses returns them and sends no request, so cleaning,
    retries of failed tasks downstream and re-runs all read the same landed rows. The store
    numbers that failed are in `<table>__failed`, with their status.
    """
    if warehouse.commit_of_run(table, run_id) is None:
        count = fetch_store_count(warehouse.spark, count_url, headers, send)
        fetched = fetch_store_responses(warehouse.spark, count, base_url, headers, partitions, send)
        warehouse.replace(table, fetched, run_id=run_id, label=None)
    landed = warehouse.read_version(table, warehouse.commit_of_run(table, run_id))
    if warehouse.commit_of_run(f"{table}__failed", run_id) is None:
        failed = landed.where(~good_response(landed)).select("store_number", "status_code")
        warehouse.replace(f"{table}__failed", failed, run_id=run_id, label=None)
    return landed
