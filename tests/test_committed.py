"""Jobs that store what they compute return the rows of the plans that only look, and commit all parts together."""

import os

import pytest

from cdcweave.plans import committed, jobs, queries
from cdcweave.plans.live import PriorState, live_cycle
from cdcweave.sources.landed import LANDED_SCHEMAS
from cdcweave.specs import ColumnSpec, TableSpec
from tests.conftest import feed, page_row, user
from tests.test_upstream import FakeApi

FEED = ["capture_users", "capture_workspaces", "capture_groups", "capture_access_rules", "audit_append", "poison_rows", "envelope_rejects", "page_validation", "offset_commit", "registry_offset_commit"]
CATALOGUE = ["capture_providers", "capture_models", "capture_mcp_servers", "capture_mcp_tools", "capture_tenants", "catalogue_cursor_commit", "revision_commit"]


def rows(frame, columns):
    return sorted((tuple(row) for row in frame.select(*columns).collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_rows_equal_the_plans(spark, data_dir, folder, monkeypatch):
    root = os.path.join(data_dir, folder)
    feed, catalogue = committed.feed_phase(spark, root), committed.catalogue_phase(spark, root)
    monkeypatch.setattr(committed, "feed_phase", lambda *_: feed)
    monkeypatch.setattr(committed, "catalogue_phase", lambda *_: catalogue)
    for name in FEED + CATALOGUE:
        stored, planned = getattr(committed, name)(spark, root), getattr(queries, name)(spark, root)
        assert stored.columns == planned.columns, name
        columns = [column for column in planned.columns if column not in ("payload", "display_payload")]
        assert rows(stored, columns) == rows(planned, columns), name
    (commit,) = feed[0].commits()
    assert {"stream_states", "change_audit", "stream_rejects", "change_cursor", "registry_cursor"} <= set(commit["written"])
    assert commit["metrics"]["malformed"] == queries.envelope_rejects(spark, root).count()
    (commit,) = catalogue.commits()
    assert {"provider", "model", "mcp_server", "mcp_tool", "tenant", "catalogue_cursor", "catalogue_revision"} <= set(commit["written"])


def test_a_bad_page_is_listed_and_its_cycle_left_out(spark, monkeypatch):
    # Made-up pages: the second cycle has one page with a bad status beside a good one.
    bad = page_row(3, [], cycle=2, page_no=1, status=500)
    nameless = {"entityType": "USER", "machine": {"userId": "8"}}
    pages = [page_row(1, [user(1, "CREATE", 5, "Ann"), nameless]), page_row(2, [user(2, "UPDATE", 5, "Bea")], cycle=2), bad, bad]

    class Tables:
        feed_pages = feed(spark, pages)
        registry_pages = spark.createDataFrame([], LANDED_SCHEMAS["registry_pages"])
        change_audit, change_cursor, user_dim = (spark.createDataFrame([], LANDED_SCHEMAS[name]) for name in ("change_audit", "change_cursor", "user_dim"))

    monkeypatch.setattr(committed, "Landed", lambda *_: Tables)
    assert [tuple(row) for row in committed.page_validation(spark, "").collect()] == [(3, 2, 1, 2, "bad_status")]
    assert [tuple(row) for row in committed.envelope_rejects(spark, "").collect()] == [(1, 1, 1, 2, True, False, True)]
    assert [row["name"] for row in committed.capture_users(spark, "").where("user_id = 5").collect()] == ["Ann"]


def test_a_live_pull_keeps_a_declared_table(spark):
    badge = TableSpec("badge", (ColumnSpec("badge_id", ("badgeId",)),), (ColumnSpec("colour", ("colour",), "string"),), entity_type="BADGE")
    entries = [{"id": str(i), "entityType": "BADGE", "action": "CREATE", "record": {"badgeId": "5", "colour": colour}} for i, colour in ((1, "red"), (2, "blue"))]
    api = FakeApi({(1, 2): entries}, registry=[{"seq": "1", "customerId": "1", "tenantId": "2", "lastChangeId": "2"}])
    lake, prior = jobs.new_lake(spark, "declared"), PriorState.empty(spark)
    assert live_cycle(lake, prior, "http://upstream", 1, get=api, specs=(badge,), payload_fields=("record", "view"))["stream"]
    stored = jobs.read_table(lake, prior, badge, (badge,))
    assert stored.columns == ["customer_id", "badge_id", "colour", "is_deleted"] and [tuple(row) for row in stored.collect()] == [(1, 5, "blue", False)]
