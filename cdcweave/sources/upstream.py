"""Pull responses from the upstream change API on executors.

The API pages three resources by offset or by object type:

* ``cursors?startOffset=N&limit=L``: the tenant registry;
* ``changes?customerId=C&tenantId=T&view=BOTH&startOffset=N&limit=L``: one pair's change log;
* ``{objectType}/list?customerId=C&tenantId=T[&updatedSince=ISO]``: a catalogue snapshot or delta.

Pairs are pulled in parallel: the pending pairs are repartitioned by pair
and each task pages its pairs in order with ``mapInPandas``. A page loop
stops when ``hasMore`` is false, when a page makes no progress, or after
``max_pages`` pages. A 410 on the change log becomes a status row (the
log was pruned), a blank 200 body reads as ``{}``, and any other status
fails the task. Outputs have the landed-table schemas, so a pull can be
landed once and every job runs from the landed pages (a retried fetch may
see a longer last page, which must not change results after landing).
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession

from cdcweave.sources.landed import LANDED_SCHEMAS

#: Entries per page and the page cap of one pull.
PAGE_LIMIT = 1000
MAX_PAGES = 10_000
#: Default path prefix of the API under the base URL.
API_PATH = "/api/v1/"

Getter = Callable[[str], tuple[int, str | None]]


class UpstreamError(RuntimeError):
    """The upstream answered with a status that fails the cycle, or an unusable page."""


class HttpGetter:
    """Blocking GET with connect and read timeouts; returns (status, body)."""

    def __init__(self, timeout_seconds: float = 30.0):
        self.timeout = timeout_seconds

    def __call__(self, url: str) -> tuple[int, str | None]:
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, None


def _fetch_id(*parts) -> int:
    """A stable 63-bit id for one request, so a retried fetch keeps its id."""
    return xxhash.xxh64("|".join(str(p) for p in parts).encode()).intdigest() >> 1


def page_all(get: Getter, url_prefix: str, start: int, allow_gone: bool = False,
             limit: int = PAGE_LIMIT, max_pages: int = MAX_PAGES) -> Iterator[tuple[int, int, int, str | None]]:
    """Yield ``(page_no, start_offset, status, body)`` for one offset-paged resource."""
    offset = start
    for page_no in range(max_pages):
        status, body = get(f"{url_prefix}startOffset={offset}&limit={limit}")
        if allow_gone and status == 410:
            yield page_no, offset, 410, None
            return
        if status != 200:
            raise UpstreamError(f"GET {url_prefix}startOffset={offset} -> HTTP {status}")
        body = body if body is not None and body.strip() else "{}"
        yield page_no, offset, 200, body
        try:
            doc = json.loads(body)
        except ValueError as exc:
            raise UpstreamError(f"invalid JSON page at {url_prefix}startOffset={offset}") from exc
        nxt = doc.get("nextOffset", offset) if isinstance(doc, dict) else offset
        if not isinstance(nxt, int) or isinstance(nxt, bool):
            raise UpstreamError(f"non-integer nextOffset at {url_prefix}startOffset={offset}")
        if nxt <= offset:
            return
        offset = nxt
        if doc.get("hasMore") is not True:
            return


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def change_pages(batches: Iterator[pd.DataFrame], get: Getter, prefix: str, cycle_no: int, max_pages: int = MAX_PAGES) -> Iterator[pd.DataFrame]:
    """Landed rows of the pending pairs' change pages, each handed on before the next page is asked for."""
    columns = ["fetch_id", "cycle_no", "customer_id", "tenant_id", "pair_order", "page_no", "start_offset", "status", "fetched_at", "body"]
    for batch in batches:
        for r in batch.itertuples(index=False):
            url = f"{prefix}customerId={r.customer_id}&tenantId={r.tenant_id}&view=BOTH&"
            for page_no, start, status, body in page_all(get, url, int(r.from_offset), True, max_pages=max_pages):
                fetch_id = _fetch_id("changes", cycle_no, r.customer_id, r.tenant_id, page_no, start)
                yield pd.DataFrame([(fetch_id, cycle_no, r.customer_id, r.tenant_id, r.pair_order, page_no, start, status, _now(), body)], columns=columns)


def pull_changes(pending: DataFrame, base_url: str, cycle_no: int, get: Getter | None = None,
                 api_path: str = API_PATH, max_pages: int = MAX_PAGES) -> DataFrame:
    """Change pages of every pending pair, fetched on executors.

    ``pending`` has ``customer_id``, ``tenant_id``, ``pair_order`` and
    ``from_offset`` (see ``progress.pending_ranges``, rows with ``pull``).
    Returns rows with the ``feed_pages`` schema.
    """
    getter = get or HttpGetter()
    prefix = base_url.rstrip("/") + api_path + "changes?"

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return change_pages(batches, getter, prefix, cycle_no, max_pages)

    parts = max(1, pending.sparkSession.sparkContext.defaultParallelism)
    return (pending.select("customer_id", "tenant_id", "pair_order", "from_offset")
            .repartition(parts, "customer_id", "tenant_id")
            .mapInPandas(fetch, LANDED_SCHEMAS["feed_pages"]))


def pull_registry(spark: SparkSession, base_url: str, start_offset: int, cycle_no: int,
                  get: Getter | None = None, api_path: str = API_PATH) -> DataFrame:
    """Registry pages from ``start_offset`` (one sequential log, fetched by one task)."""
    getter = get or HttpGetter()
    prefix = base_url.rstrip("/") + api_path + "cursors?"

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                for page_no, start, _, body in page_all(getter, prefix, int(r.start_offset)):
                    yield pd.DataFrame([(_fetch_id("cursors", cycle_no, page_no, start), cycle_no, start, _now(), body)],
                                       columns=["fetch_id", "cycle_no", "start_offset", "fetched_at", "body"])

    seed = spark.createDataFrame([(start_offset,)], "start_offset bigint")
    return seed.mapInPandas(fetch, LANDED_SCHEMAS["registry_pages"])


def catalogue_requests_for(cursors: DataFrame, object_types: list[str], gate_open: bool,
                           revision: int | None) -> DataFrame:
    """Global catalogue requests of one cycle: every type when the gate is open, else none.

    Each type asks for a delta from its saved cursor (``cursors`` has
    ``object_type`` and ``next_updated_since``) or, without one, a full
    snapshot. ``gate_open`` and ``revision`` come from the cycle's
    revision gate.
    """
    from pyspark.sql import functions as F

    spark = cursors.sparkSession
    types = spark.createDataFrame([(t, i) for i, t in enumerate(object_types if gate_open else [])],
                                  "object_type string, type_order int")
    since = F.date_format("next_updated_since", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    cur = cursors.select("object_type", since.alias("updated_since"))
    return types.join(cur, "object_type", "left").select(
        "object_type", "type_order", "updated_since", F.lit(revision).cast("bigint").alias("revision"))


def pull_catalogue(requests: DataFrame, base_url: str, cycle_no: int, context: dict[str, str],
                   get: Getter | None = None, api_path: str = API_PATH) -> DataFrame:
    """Global catalogue bodies, one request per row of ``requests``.

    ``requests`` has ``object_type``, ``updated_since`` (NULL for a full
    snapshot) and ``revision``. Returns rows with the ``catalogue_pulls`` schema.
    """
    getter = get or HttpGetter()
    base = base_url.rstrip("/") + api_path
    ctx = f"customerId={context['customer_id']}&tenantId={context['tenant_id']}"

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                since = None if pd.isna(r.updated_since) else r.updated_since
                url = f"{base}{r.object_type}/list?{ctx}"
                if since is not None:
                    url += "&updatedSince=" + urllib.parse.quote(since, safe=":.-T")
                status, body = getter(url)
                if status != 200:
                    raise UpstreamError(f"GET {url} -> HTTP {status}")
                body = body if body is not None and body.strip() else "{}"
                rev = None if pd.isna(r.revision) else int(r.revision)
                rows.append((_fetch_id("list", cycle_no, r.object_type, since), cycle_no, r.object_type, rev,
                             since, _now(), body))
            yield pd.DataFrame(rows, columns=["pull_id", "cycle_no", "object_type", "revision", "updated_since",
                                              "fetched_at", "body"])

    return requests.select("object_type", "updated_since", "revision").mapInPandas(
        fetch, LANDED_SCHEMAS["catalogue_pulls"])


def pull_tenants(pairs: DataFrame, base_url: str, cycle_no: int, get: Getter | None = None,
                 api_path: str = API_PATH, object_type: str = "tenant") -> DataFrame:
    """Per-pair tenant snapshots for every known pair, fetched on executors (``tenant_pulls`` schema)."""
    getter = get or HttpGetter()
    base = base_url.rstrip("/") + api_path + object_type + "/list?"

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                status, body = getter(f"{base}customerId={r.customer_id}&tenantId={r.tenant_id}")
                if status != 200:
                    raise UpstreamError(f"tenant snapshot ({r.customer_id}, {r.tenant_id}) -> HTTP {status}")
                body = body if body is not None and body.strip() else "{}"
                rows.append((_fetch_id("tenant", cycle_no, r.customer_id, r.tenant_id), cycle_no, r.customer_id,
                             r.tenant_id, _now(), body))
            yield pd.DataFrame(rows, columns=["pull_id", "cycle_no", "customer_id", "tenant_id", "fetched_at",
                                              "body"])

    parts = max(1, pairs.sparkSession.sparkContext.defaultParallelism)
    return (pairs.select("customer_id", "tenant_id").repartition(parts, "customer_id", "tenant_id")
            .mapInPandas(fetch, LANDED_SCHEMAS["tenant_pulls"]))
