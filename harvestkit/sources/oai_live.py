"""Request OAI-PMH pages from live repositories, as a Spark data source.

Each slice (an endpoint and a range of dates) is a partition, so Spark
requests many slices at a time and repeats only those that a lost executor
held. Within a slice, pages are requested one after the other, because each
names the token of the next.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
import urllib.parse
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from harvestkit.functions.xml import parse_oai_page
from harvestkit.schemas import TABLES
from harvestkit.session import ship_package
from harvestkit.sources.fetch import Transport, http_get

#: Statuses that mean a service is busy or down for a moment.
PASSING = (429, 500, 502, 503, 504)

PAGES = T.StructType([*TABLES["oai_pages"].fields, T.StructField("error", T.StringType())])


@dataclass
class Slice(InputPartition):
    """One chain of pages: what to list from which endpoint, and the run that it counts for."""

    harvest_key: str
    endpoint: str
    verb: str = "ListRecords"
    prefix: str | None = "oai_dc"
    since: str | None = None
    until: str | None = None

    def first_uri(self) -> str:
        given = {"verb": self.verb, "metadataPrefix": self.prefix if self.verb == "ListRecords" else None,
                 "from": self.since, "until": self.until}
        return f"{self.endpoint}?{urllib.parse.urlencode({k: v for k, v in given.items() if v})}"

    def next_uri(self, token: str) -> str:
        return f"{self.endpoint}?{urllib.parse.urlencode({'verb': self.verb, 'resumptionToken': token})}"


def date_slices(run: str, endpoint: str, first: dt.date, last: dt.date, days: int, prefix: str = "oai_dc") -> list[Slice]:
    """Slices of ``days`` days that cover all records changed from ``first`` to ``last``, both included.

    Each is a run of its own, named ``run/date``, because a run has one chain of record pages.
    """
    starts = [first + dt.timedelta(d) for d in range(0, (last - first).days + 1, days)]
    return [Slice(f"{run}/{s}", endpoint, prefix=prefix, since=str(s), until=str(min(last, s + dt.timedelta(days - 1))))
            for s in starts]


def get_xml(uri: str, timeout: float) -> tuple[int, str, str]:
    return http_get(uri, timeout, {"Accept": "text/xml, application/xml"})


@dataclass
class PageReader(DataSourceReader):
    """Follows the chain of each slice to its end, or to a page that fails ``tries`` times."""

    slices: list[Slice]
    get: Transport
    tries: int
    wait_s: float
    throttle_s: float
    timeout_s: float

    def partitions(self) -> list[Slice]:
        return self.slices

    def _request(self, uri: str) -> tuple[int, str | None, str | None, str | None]:
        """Status, content type, body and error of the last try; status 0 if there was no answer."""
        for n in range(self.tries):
            time.sleep(self.throttle_s if n == 0 else self.wait_s * 2 ** (n - 1))
            try:
                answer = (*self.get(uri, self.timeout_s), None)
            except Exception as e:  # any failure of a request is a row, like a bad status
                answer = (0, None, None, f"{type(e).__name__}: {e}")
            if answer[0] and answer[0] not in PASSING:
                break
        return answer

    def read(self, partition: Slice | None) -> Iterator[tuple]:
        uri, seen = partition.first_uri() if partition else None, set()  # Spark reads one partition None if there are none
        while uri:
            seen.add(uri)
            at = dt.datetime.now(dt.timezone.utc)
            status, kind, body, error = self._request(uri)
            page = parse_oai_page(body) if status == 200 else {}
            token = page.get("token")
            following = partition.next_uri(token) if token else None
            if following in seen:
                following, error = None, "the page names a token that was followed before"
            name = hashlib.sha256(f"{partition.harvest_key} {uri} {at}".encode()).digest()
            row = {"page_id": int.from_bytes(name[:8], "big") >> 1, "verb": partition.verb, "harvest_key": partition.harvest_key,
                   "uri": uri, "status": status, "content_type": kind, "body": body, "fetched_at": at, "error": error}
            yield tuple(row[f.name] for f in PAGES.fields)
            uri = following


def request_pages(spark: SparkSession, slices: list[Slice], transport: Transport = get_xml, tries: int = 4,
                  wait_s: float = 1.0, throttle_ms: int = 0, timeout_s: float = 30.0) -> DataFrame:
    """Pages of all ``slices`` as rows of the landed page table, with ``error``.

    A request is tried up to ``tries`` times, with a wait that starts at
    ``wait_s`` and doubles. A page that still fails is a row with its last
    status (0 without an answer), and ends its slice. Write the result before
    using it: every action requests the pages anew.
    """
    ship_package(spark)
    reader = PageReader(list(slices), transport, tries, wait_s, throttle_ms / 1000, timeout_s)

    class Pages(DataSource):
        @classmethod
        def name(cls) -> str:
            return "oai_pages"

        def schema(self) -> T.StructType:
            return PAGES

        def reader(self, schema: T.StructType) -> DataSourceReader:
            return reader

    spark.dataSource.register(Pages)
    return spark.read.format("oai_pages").load()
