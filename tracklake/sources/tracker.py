"""Requests to an issue tracker's web API, made by the executors.

Requests are rows of a DataFrame, one per page or catalog, so planning them,
spreading them and landing the responses are ordinary Spark steps.  A service
is anything that answers such rows: :class:`TrackerApi` asks the live tracker,
:class:`RecordedPages` and :class:`RecordedCatalogs` look the responses up in
tables landed earlier, for replays and tests.
"""

from __future__ import annotations

import base64
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tracklake.functions import times as T

# Responses worth asking for again: too many requests, and passing faults of the server.
RETRIED = (429, 500, 502, 503, 504)


def http_get(url: str, headers: dict[str, str], timeout: float) -> tuple[int, str]:
    """Status and text of one response, error pages included."""
    try:
        with urllib.request.urlopen(urllib.request.Request(url, headers=headers), timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode("utf-8", "replace")


@dataclass(frozen=True)
class TrackerApi:
    """A live tracker: its address, login and limits.

    With a ``user`` the ``token`` is sent as a password, else as a bearer
    token.  At most ``parallel`` requests run at once, each tried up to
    ``attempts`` times with growing pauses.  ``get`` makes one request.
    """

    url: str
    user: str | None = None
    token: str | None = field(default=None, repr=False)
    page_size: int = 250
    parallel: int = 8
    attempts: int = 5
    pause: float = 1.0
    timeout: float = 60.0
    get: Callable[[str, dict[str, str], float], tuple[int, str]] = http_get

    def __post_init__(self) -> None:
        if not self.url.startswith(("https://", "http://")):
            raise ValueError(f"not a web address: {self.url}")

    def headers(self) -> dict[str, str]:
        """Request headers with the login."""
        found = {"Accept": "application/json"}
        if self.user is not None:
            login = base64.b64encode(f"{self.user}:{self.token or ''}".encode()).decode()
            found["Authorization"] = f"Basic {login}"
        elif self.token is not None:
            found["Authorization"] = f"Bearer {self.token}"
        return found

    def request(self, path: str) -> tuple[int, str]:
        """Status and text for one path; the last answer counts if errors persist.

        Without any answer the last fault is raised, so that Spark repeats
        the task.
        """
        for attempt in range(1, self.attempts + 1):
            try:
                status, body = self.get(self.url.rstrip("/") + path, self.headers(), self.timeout)
                if status not in RETRIED or attempt == self.attempts:
                    return status, body
            except OSError:
                if attempt == self.attempts:
                    raise
            time.sleep(min(60.0, self.pause * 2 ** (attempt - 1)))
        raise ValueError("attempts must be positive")

    def _answers(self, requests: DataFrame, order: list[str]) -> DataFrame:
        """Ask for each row's ``path``; each task takes one range of the rows in ``order``."""
        kept = [f for f in requests.schema.fields if f.name != "path"]
        names = [f.name for f in kept] + ["fetched", "http_status", "body"]
        made = [StructField("fetched", LongType()), StructField("http_status", IntegerType()), StructField("body", StringType())]

        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, path in enumerate(batch.column(len(kept)).to_pylist()):
                    status, body = self.request(path)
                    row = batch.slice(i, 1)
                    answer = [pa.array([time.time_ns() // 1000], pa.int64()), pa.array([status], pa.int32()), pa.array([body], pa.string())]
                    yield pa.RecordBatch.from_arrays([*row.columns[: len(kept)], *answer], names=names)

        ranges = requests.select(*[f.name for f in kept], "path").repartitionByRange(self.parallel, *order)
        asked = ranges.mapInArrow(ask, StructType(kept + made))
        return asked.withColumn("fetched_at", F.timestamp_micros("fetched")).drop("fetched")

    def pages(self, requests: DataFrame) -> DataFrame:
        """Answer (search_id, project_key, jql, start_at) rows with landed-page rows."""
        query = F.concat(
            F.lit("/rest/api/2/search?jql="), F.url_encode("jql"), F.lit("&startAt="), F.col("start_at").cast("string"),
            F.lit(f"&maxResults={self.page_size}"),
        )
        answers = self._answers(requests.withColumn("path", query), ["search_id", "start_at"])
        return answers.withColumn("page_id", F.xxhash64("search_id", "start_at"))

    def catalogs(self, projects: DataFrame) -> DataFrame:
        """Answer (project_key) rows with landed-catalog rows."""
        key = F.replace(F.url_encode("project_key"), F.lit("+"), F.lit("%20"))
        path = F.concat(F.lit("/rest/api/2/project/"), key, F.lit("/statuses"))
        answers = self._answers(projects.select("project_key", path.alias("path")), ["project_key"])
        return answers.withColumn("catalog_id", F.xxhash64("project_key", "fetched_at"))


@dataclass(frozen=True)
class RecordedPages:
    """Search pages landed earlier, standing in for the live tracker."""

    recorded: DataFrame

    def searches(self) -> DataFrame:
        """The recorded searches: search_id, project_key, jql."""
        return self.recorded.groupBy("search_id").agg(F.min("project_key").alias("project_key"), F.min("jql").alias("jql"))

    def pages(self, requests: DataFrame) -> DataFrame:
        """The recorded page of each request, the lowest page_id of several; none without a recording."""
        first = self.recorded.groupBy("search_id", "start_at").agg(F.min("page_id").alias("page_id"))
        chosen = first.join(requests.select("search_id", "start_at"), ["search_id", "start_at"], "left_semi").select("page_id")
        return self.recorded.join(chosen, "page_id", "left_semi").dropDuplicates(["page_id"])


@dataclass(frozen=True)
class RecordedCatalogs:
    """Status catalogs landed earlier, standing in for the live tracker on every day they cover."""

    recorded: DataFrame

    def catalogs(self, projects: DataFrame) -> DataFrame:
        """Each project's last recorded catalog of every day, the lowest catalog_id of several."""
        last = F.max_by("catalog_id", F.struct("fetched_at", -F.col("catalog_id")))
        asked = self.recorded.select("catalog_id", "fetched_at", "project_key").join(projects, "project_key", "left_semi")
        chosen = asked.groupBy("project_key", T.utc_date(F.col("fetched_at"))).agg(last.alias("catalog_id")).select("catalog_id")
        return self.recorded.join(chosen, "catalog_id", "left_semi").dropDuplicates(["catalog_id"])
