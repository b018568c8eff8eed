"""Edge cases of the merge, audit, routing, cursor and gate semantics (all ids and names are made up)."""

import datetime as dt
import json

from cdcweave.operators.audit import audit_append
from cdcweave.plans import catalogue as cat
from cdcweave.plans.stream import capture_long, capture_table, change_entries
from cdcweave.sources.landed import LANDED_SCHEMAS
from cdcweave.specs import CATALOGUE_SPECS, STREAM_SPECS, spec_by_table
from tests.conftest import entry, feed, page_row, user, user_dim

USER = spec_by_table(STREAM_SPECS, "user")
SEED = [(1, 10, "ten", False), (1, 20, "twenty", False)]


def users(spark, pages, stored=SEED):
    return sorted(tuple(r) for r in capture_table(feed(spark, pages), USER, user_dim(spark, stored)).collect())


def test_malformed_first_alias_does_not_fall_back(spark):
    p = [page_row(1, [entry(43, "USER", "CREATE", {"userId": "k-1f3a", "id": "30", "userName": "x"})])]
    assert users(spark, p) == sorted(SEED)


def test_delete_without_payload_key_does_nothing(spark):
    e = entry(43, "USER", "DELETE", {"isDeleted": True})
    e["entityId"] = "10"
    assert users(spark, [page_row(1, [e])]) == sorted(SEED)


def test_rule_that_changes_type_stays_live_in_its_old_table(spark):
    specs = tuple(spec_by_table(STREAM_SPECS, t) for t in ("llm_access_rule", "mcp_access_rule"))
    p = [page_row(1, [entry(40, "RULE", "CREATE", {"ruleId": "5", "name": "r", "ruleType": 0})]),
         page_row(2, [entry(41, "RULE", "UPDATE", {"ruleId": "5", "name": "r2", "ruleType": 2})], page_no=1)]
    long = capture_long(change_entries(feed(spark, p)), specs)
    assert sorted((r.table_name, r.d0, r.is_deleted) for r in long.collect()) == [
        ("llm_access_rule", "r", False), ("mcp_access_rule", "r2", False)]


def test_entry_without_id_is_merged_but_not_audited(spark):
    p = [page_row(1, [user(None, "UPDATE", 20, "no-id"), entry(44, "USER", None, {"userId": "10", "isDeleted": True})])]
    assert (1, 20, "no-id", False) in users(spark, p)
    assert audit_append(change_entries(feed(spark, p)), None).count() == 0


def test_tenants_of_one_customer_overwrite_in_registry_order(spark):
    p = [page_row(1, [user(50, "UPDATE", 20, "from-tenant-3")], tenant=3, pair_order=2),
         page_row(2, [user(60, "UPDATE", 20, "from-tenant-2")], tenant=2, pair_order=1)]
    assert (1, 20, "from-tenant-3", False) in users(spark, p)


def test_old_page_replayed_alone_overwrites_newer_values(spark):
    old = [user(43, "UPDATE", 20, "old")]
    p = [page_row(1, old, cycle=1), page_row(2, [user(44, "UPDATE", 20, "new")], cycle=1, page_no=1),
         page_row(3, old, cycle=2)]
    assert (1, 20, "old", False) in users(spark, p)


def test_duplicate_entry_within_a_page_is_audited_once(spark):
    p = [page_row(1, [user(43, "UPDATE", 20, "a"), user(43, "UPDATE", 20, "a")])]
    assert audit_append(change_entries(feed(spark, p)), None).count() == 1


def test_only_poison_values_still_advance_the_cursor(spark):
    t = dt.datetime(2026, 9, 1)
    rows = [(1, 1, "providercatalogue", 3, None, t, json.dumps({"a": {"name": "keyless"}}))]
    pulls = spark.createDataFrame(rows, LANDED_SCHEMAS["catalogue_pulls"])
    assert cat.capture_catalogue(pulls, spec_by_table(CATALOGUE_SPECS, "provider")).count() == 0
    assert [r.next_updated_since for r in cat.cursor_commit(pulls).collect()] == [t - dt.timedelta(seconds=60)]


def test_a_lower_revision_also_opens_the_gate(spark):
    def reg(fetch, cycle, rev):
        body = {"entries": [], "startOffset": 1, "nextOffset": 1, "globalCatalog": {"schemaRevision": rev}}
        return (fetch, cycle, 1, dt.datetime(2026, 9, cycle), json.dumps(body))
    pages = spark.createDataFrame([reg(1, 1, 5), reg(2, 2, 5), reg(3, 3, 4)], LANDED_SCHEMAS["registry_pages"])
    got = sorted((r.cycle_no, r.revision, r.stored_before, r.gate_open) for r in cat.revision_gate(pages).collect())
    assert got == [(1, 5, None, True), (2, 5, 5, False), (3, 4, 5, True)]
