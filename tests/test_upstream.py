"""Pulling from the upstream API, against an in-memory stand-in for it (all pages are made up)."""

import json
from urllib.parse import parse_qs, urlparse

import pytest

from cdcweave.plans.stream import capture_table, change_entries
from cdcweave.sources.upstream import (
    UpstreamError,
    catalogue_requests_for,
    page_all,
    pull_catalogue,
    pull_changes,
    pull_registry,
    pull_tenants,
)
from cdcweave.specs import STREAM_SPECS, spec_by_table


class FakeApi:
    """Answers GETs from a dict of change logs: (customer, tenant) -> list of entries by id."""

    def __init__(self, logs, gone=(), page=2, registry=None, catalogue=None, blank_tenants=(), revision=None):
        self.logs, self.gone, self.page, self.revision = logs, set(gone), page, revision
        self.registry = registry or []
        self.catalogue = catalogue or {}
        self.blank_tenants = set(blank_tenants)

    def __call__(self, url):
        u = urlparse(url)
        q = {k: v[0] for k, v in parse_qs(u.query).items()}
        if u.path.endswith("/changes"):
            pair = (int(q["customerId"]), int(q["tenantId"]))
            start = int(q["startOffset"])
            if pair in self.gone:
                return 410, None
            log = [e for e in self.logs.get(pair, []) if int(e["id"]) >= start][: self.page]
            nxt = int(log[-1]["id"]) + 1 if log else start
            more = any(int(e["id"]) >= nxt for e in self.logs.get(pair, []))
            body = {"entries": log, "startOffset": start, "nextOffset": nxt}
            if more:
                body["hasMore"] = True
            return 200, json.dumps(body)
        if u.path.endswith("/cursors"):
            start = int(q["startOffset"])
            rows = [r for r in self.registry if int(r["seq"]) >= start]
            nxt = int(rows[-1]["seq"]) + 1 if rows else start
            body = {"entries": rows, "startOffset": start, "nextOffset": nxt, "hasMore": False}
            if self.revision is not None:
                body["globalCatalog"] = {"schemaRevision": self.revision}
            return 200, json.dumps(body)
        if u.path.endswith("/tenant/list"):
            pair = (int(q["customerId"]), int(q["tenantId"]))
            if pair in self.blank_tenants:
                return 200, "  "
            return 200, json.dumps({q["tenantId"]: {"tenantId": q["tenantId"], "name": f"t{q['tenantId']}"}})
        if u.path.endswith("/list"):
            otype = u.path.rsplit("/", 2)[-2]
            return 200, json.dumps(self.catalogue.get((otype, q.get("updatedSince")), {}))
        return 404, None


def user_entry(cid, uid, name):
    return {"id": str(cid), "entityType": "USER", "action": "UPDATE", "machine": {"userId": str(uid), "userName": name}}


def test_page_loop_stops_on_no_progress_and_page_cap():
    api = FakeApi({(1, 2): [user_entry(i, 10, f"n{i}") for i in range(5, 12)]}, page=2)
    pages = list(page_all(api, "http://x/api/v1/changes?customerId=1&tenantId=2&view=BOTH&", 5, True))
    assert [p[1] for p in pages] == [5, 7, 9, 11]
    capped = list(page_all(api, "http://x/api/v1/changes?customerId=1&tenantId=2&view=BOTH&", 5, True, max_pages=2))
    assert len(capped) == 2
    with pytest.raises(UpstreamError):
        list(page_all(lambda url: (503, None), "http://x/api/v1/cursors?", 1))


def test_pull_changes_then_capture(spark):
    api = FakeApi({(1, 2): [user_entry(i, 10 + i % 3, f"n{i}") for i in range(1, 8)],
                   (1, 3): [user_entry(i, 20, "x") for i in range(40, 42)]}, gone=[(5, 6)])
    pending = spark.createDataFrame([(1, 2, 1, 1), (1, 3, 2, 40), (5, 6, 3, 9)],
                                    "customer_id bigint, tenant_id bigint, pair_order bigint, from_offset bigint")
    pages = pull_changes(pending, "http://upstream", cycle_no=1, get=api)
    rows = sorted((r.customer_id, r.tenant_id, r.page_no, r.start_offset, r.status) for r in pages.collect())
    assert rows == [(1, 2, 0, 1, 200), (1, 2, 1, 3, 200), (1, 2, 2, 5, 200), (1, 2, 3, 7, 200),
                    (1, 3, 0, 40, 200), (5, 6, 0, 9, 410)]
    users = sorted(tuple(r) for r in capture_table(pages, spec_by_table(STREAM_SPECS, "user")).collect())
    assert users == [(1, 10, "n6", False), (1, 11, "n7", False), (1, 12, "n5", False), (1, 20, "x", False)]
    assert change_entries(pages).count() == 9


def test_pull_registry_catalogue_and_tenants(spark):
    api = FakeApi({}, registry=[{"seq": "5", "customerId": "1", "tenantId": "2", "lastChangeId": "9"}],
                  catalogue={("providercatalogue", None): {"a": {"providerCatalogueId": "1", "name": "p"}},
                             ("modelcatalogue", "2026-09-01T00:00:00.000000Z"): {}},
                  blank_tenants=[(1, 3)])
    reg = pull_registry(spark, "http://upstream", 5, cycle_no=1, get=api).collect()
    assert len(reg) == 1 and reg[0].start_offset == 5
    cursors = spark.createDataFrame([("modelcatalogue", __import__("datetime").datetime(2026, 9, 1))],
                                    "object_type string, next_updated_since timestamp")
    req = catalogue_requests_for(cursors, ["providercatalogue", "modelcatalogue"], True, 3)
    pulls = sorted((r.object_type, r.updated_since, r.revision, r.body) for r in
                   pull_catalogue(req, "http://upstream", 1, {"customer_id": "1", "tenant_id": "1"}, get=api).collect())
    assert pulls[0] == ("modelcatalogue", "2026-09-01T00:00:00.000000Z", 3, "{}")
    assert pulls[1][0] == "providercatalogue" and pulls[1][1] is None
    assert catalogue_requests_for(cursors, ["providercatalogue"], False, 3).count() == 0
    pairs = spark.createDataFrame([(1, 2), (1, 3)], "customer_id bigint, tenant_id bigint")
    t = sorted((r.tenant_id, r.body) for r in pull_tenants(pairs, "http://upstream", 1, get=api).collect())
    assert t[1] == (3, "{}") and json.loads(t[0][1])["2"]["name"] == "t2"


def test_live_cycles_pull_land_and_apply(spark):
    from cdcweave.plans.jobs import new_lake, read_catalogue_dims, read_stream_dims
    from cdcweave.plans.live import PriorState, live_cycle
    api = FakeApi({(1, 2): [user_entry(1, 10, "a"), user_entry(2, 11, "b"), user_entry(3, 10, "c")]},
                  registry=[{"seq": "1", "customerId": "1", "tenantId": "2", "lastChangeId": "3"}],
                  catalogue={("providercatalogue", None): {"x": {"providerCatalogueId": "7", "name": "p7"}}},
                  revision=3)
    lake = new_lake(spark, "live")
    prior = PriorState.empty(spark)
    assert live_cycle(lake, prior, "http://upstream", 1, get=api) == {"stream": True, "catalogue": True}
    dims = sorted((r.table_name, r.entity_id, r.name, r.is_deleted) for r in read_stream_dims(lake, prior).collect())
    assert dims == [("user", 10, "c", False), ("user", 11, "b", False)]
    cursor = lake.read_snapshot("change_cursor", "customer_id bigint, tenant_id bigint, next_change_offset bigint")
    assert [tuple(r) for r in cursor.collect()] == [(1, 2, 4)]
    cat = sorted((r.table_name, r.entity_id, r.name) for r in read_catalogue_dims(lake).collect())
    assert cat == [("provider", 7, "p7"), ("tenant", 2, "t2")]
    assert lake.read_snapshot("catalogue_revision", "schema_revision bigint").first()[0] == 3
    # Same revision and no registry movement: no global pulls, nothing for the stream phase.
    result = live_cycle(lake, prior, "http://upstream", 2, get=api)
    assert result["stream"] is False
    landed = spark.read.parquet(f"{lake.base}/landing/catalogue_pulls/cycle=2")
    assert landed.count() == 0


def test_capped_pull_holds_the_registry_offset_until_drained(spark):
    from cdcweave.plans.jobs import REGISTRY_CURSOR_SCHEMA, new_lake, read_stream_dims
    from cdcweave.plans.live import PriorState, live_cycle
    api = FakeApi({(1, 2): [user_entry(i, 10, f"n{i}") for i in range(1, 8)]}, page=2,
                  registry=[{"seq": "1", "customerId": "1", "tenantId": "2", "lastChangeId": "7"}])
    lake = new_lake(spark, "capped")
    prior = PriorState.empty(spark)
    live_cycle(lake, prior, "http://upstream", 1, get=api, max_pages=2)
    assert lake.read_snapshot("registry_cursor", REGISTRY_CURSOR_SCHEMA) is None
    live_cycle(lake, prior, "http://upstream", 2, get=api, max_pages=2)
    assert [tuple(r) for r in read_stream_dims(lake, prior).collect()] == [("user", 1, 10, "n7", False)]
    assert lake.read_snapshot("registry_cursor", REGISTRY_CURSOR_SCHEMA).first()[0] == 2


def test_a_page_is_handed_on_before_the_next_is_asked_for():
    import pandas as pd

    from cdcweave.sources.upstream import change_pages
    asked = []

    def get(url):
        asked.append(url)
        return 200, json.dumps({"entries": [], "nextOffset": len(asked) + 1, "hasMore": len(asked) < 3})

    pending = pd.DataFrame([(1, 2, 0, 1)], columns=["customer_id", "tenant_id", "pair_order", "from_offset"])
    for number, page in enumerate(change_pages(iter([pending]), get, "http://upstream/changes?", 1), 1):
        assert len(page) == 1 and len(asked) == number
    assert number == 3
