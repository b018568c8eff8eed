"""Merge semantics of the change feed on small hand-built pages (names and ids are made up)."""

import pytest
from pyspark.sql import functions as F

from cdcweave.operators import audit as audit_ops
from cdcweave.operators.audit import audit_append
from cdcweave.plans.stream import capture_long, capture_table, change_entries
from cdcweave.specs import STREAM_SPECS, spec_by_table
from tests.conftest import entry, feed, page_row, user, user_dim

USER = spec_by_table(STREAM_SPECS, "user")
BIG = 9007199254740993  # above 2^53: must survive exactly


def users(spark, pages, stored=None):
    st = user_dim(spark, stored) if stored is not None else None
    return sorted(tuple(r) for r in capture_table(feed(spark, pages), USER, st).collect())


SEED = [(1, 10, "ten", False), (1, 20, "twenty", False)]


def test_create_rename_delete_and_activation(spark):
    p = [page_row(1, [user(43, "CREATE", 30, "thirty"), user(44, "UPDATE", 20, "twenty-b"),
                      user(45, "DELETE", 10), entry(46, "ACTIVATION", "CREATE", {"modifiedTypes": ["USER"]})],
                  start=43)]
    assert users(spark, p, SEED) == [(1, 10, "ten", True), (1, 20, "twenty-b", False), (1, 30, "thirty", False)]
    audit = audit_append(change_entries(feed(spark, p)), None)
    assert audit.count() == 4


def test_second_page_wins(spark):
    p = [page_row(1, [user(43, "CREATE", 30, "a")]), page_row(2, [user(44, "UPDATE", 30, "b")], page_no=1)]
    assert users(spark, p, SEED)[-1] == (1, 30, "b", False)


def test_payload_tombstones(spark):
    p = [page_row(1, [user(43, "UPDATE", 10, "ten", isDeleted=True),
                      entry(44, "USER", "UPDATE", {"id": "20", "op": "delete", "email": "x"})])]
    assert users(spark, p, SEED) == [(1, 10, "ten", True), (1, 20, "twenty", True)]


def test_create_then_delete_in_one_page_leaves_no_row(spark):
    p = [page_row(1, [user(43, "CREATE", 30, "a"), user(44, "DELETE", 30)])]
    assert [r for r in users(spark, p, SEED) if r[1] == 30] == []


def test_create_then_delete_across_pages_leaves_flagged_row(spark):
    p = [page_row(1, [user(43, "CREATE", 30, "a")]), page_row(2, [user(44, "DELETE", 30)], page_no=1)]
    assert (1, 30, "a", True) in users(spark, p, SEED)


def test_rename_then_delete_in_one_page_keeps_old_name(spark):
    p = [page_row(1, [user(43, "UPDATE", 20, "new"), user(44, "DELETE", 20)])]
    assert (1, 20, "twenty", True) in users(spark, p, SEED)


def test_poison_rows_are_skipped_and_later_update_applies(spark):
    p = [page_row(1, [user(43, "CREATE", 30)]),
         page_row(2, [entry(44, "USER", "CREATE", {"userId": "k-1f3a", "userName": "bad"})], page_no=1),
         page_row(3, [user(45, "UPDATE", 20, "fixed")], page_no=2)]
    assert users(spark, p, SEED) == [(1, 10, "ten", False), (1, 20, "fixed", False)]


def test_bad_last_event_hides_good_earlier_one(spark):
    p = [page_row(1, [user(43, "UPDATE", 20, "good"), user(44, "UPDATE", 20)])]
    assert (1, 20, "twenty", False) in users(spark, p, SEED)


def test_null_action_is_neither_delete_nor_upsert(spark):
    p = [page_row(1, [user(43, None, 20, "x", isDeleted=True)])]
    assert users(spark, p, SEED) == sorted(SEED)


def test_odd_action_is_an_upsert_and_revives(spark):
    stored = [(1, 10, "ten", True)]
    p = [page_row(1, [user(43, "Delete", 10, "ten")])]
    assert users(spark, p, stored) == [(1, 10, "ten", False)]


def test_repeated_page_changes_nothing_and_audits_once(spark):
    pg = page_row(1, [user(43, "CREATE", 30, "a"), user(44, "UPDATE", 20, "b")])
    once = users(spark, [pg], SEED)
    assert users(spark, [pg, pg], SEED) == once
    assert audit_append(change_entries(feed(spark, [pg, pg])), None).count() == 2


def test_big_ids_stay_exact_and_equal_ids_tie_to_later_position(spark):
    p = [page_row(1, [user(43, "CREATE", BIG, "first"), user(43, "UPDATE", BIG, "second")])]
    assert (1, BIG, "second", False) in users(spark, p, SEED)


def test_key_comes_from_payload_and_null_id_ranks_last(spark):
    p = [page_row(1, [user(None, "UPDATE", 20, "no-id"), user(43, "UPDATE", 20, "with-id")])]
    assert (1, 20, "with-id", False) in users(spark, p, SEED)


def test_rules_split_by_rule_type(spark):
    specs = tuple(spec_by_table(STREAM_SPECS, t) for t in ("llm_access_rule", "mcp_access_rule"))
    rules = [entry(40 + t, "RULE", "CREATE", {"ruleId": str(100 + t), "name": f"r{t}", "ruleType": t})
             for t in range(4)]
    rules.append(entry(50, "RULE", "CREATE", {"ruleId": "200", "name": "quoted", "ruleType": "3"}))
    rules.append(entry(51, "RULE", "DELETE", {"ruleId": "100"}))  # no ruleType: reaches neither table
    long = capture_long(change_entries(feed(spark, [page_row(1, rules)])), specs)
    got = sorted((r.table_name, r.k0, r.is_deleted) for r in long.collect())
    assert got == [("llm_access_rule", 100, False), ("llm_access_rule", 101, False),
                   ("mcp_access_rule", 102, False), ("mcp_access_rule", 103, False),
                   ("mcp_access_rule", 200, False)]


def test_lower_case_entity_type_is_not_routed(spark):
    p = [page_row(1, [entry(43, "user", "CREATE", {"userId": "30", "userName": "x"})])]
    assert users(spark, p, SEED) == sorted(SEED)


def test_customer_comes_from_the_page_row(spark):
    p = [page_row(1, [user(43, "CREATE", 10, "other-customer")], customer=5)]
    got = users(spark, p, SEED)
    assert (5, 10, "other-customer", False) in got and (1, 10, "ten", False) in got


def test_staged_rows_keep_names_exactly(spark):
    name = "  Ünïcode Name  "
    p = [page_row(1, [user(43, "CREATE", 30, name)])]
    assert (1, 30, name, False) in users(spark, p, SEED)
    assert capture_table(feed(spark, p), USER).where(F.col("name") == name).count() == 1


def test_bounded_audit_lookup_gives_the_same_rows(spark):
    stored = spark.createDataFrame(
        [(43, 1, 2, "USER", None, "UPDATE", None, None, None, None, None, None),
         (7, 1, 2, "USER", None, "UPDATE", None, None, None, None, None, None),
         (44, 1, 9, "USER", None, "UPDATE", None, None, None, None, None, None)],
        "change_id bigint, customer_id bigint, tenant_id bigint, entity_type string, entity_id bigint, "
        "action string, activation_id bigint, txn_id bigint, changed_at timestamp, changed_by bigint, "
        "payload string, display_payload string")
    pg = page_row(1, [user(43, "CREATE", 30, "a"), user(44, "UPDATE", 20, "b"), user(45, "UPDATE", 20, "c")])
    entries = change_entries(feed(spark, [pg]))
    plain = sorted(r.change_id for r in audit_append(entries, stored).collect())
    bounded = sorted(r.change_id for r in audit_append(entries, stored, bounded=True).collect())
    assert plain == bounded == [44, 45]


@pytest.mark.parametrize("limit", [0, 1_000_000])
def test_kept_entries_are_audited_by_looking_closer_at_repeated_keys_only(spark, monkeypatch, limit):
    monkeypatch.setattr(audit_ops, "SETTLED_BROADCAST_LIMIT", limit)
    again = page_row(3, [user(45, "UPDATE", 20, "later"), user(46, "UPDATE", 20, "d"), user(43, "UPDATE", 20, "stored")], page_no=1)
    pages = [page_row(1, [user(43, "CREATE", 30, "a"), user(44, "UPDATE", 20, "b"), user(45, "UPDATE", 20, "c"), user(None, "UPDATE", 20, "no id")]), again, again]
    entries = change_entries(feed(spark, pages))
    stored = audit_append(change_entries(feed(spark, [page_row(9, [user(43, "CREATE", 30, "a"), user(99, "CREATE", 30, "a")])])), None)
    settled = audit_ops.settled_keys(entries, stored)
    assert sorted((row.change_id, row.audited) for row in settled.collect()) == [(43, True), (45, False), (46, False)]
    found = audit_ops.unsettled(entries, settled)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, audit_append(entries, stored).collect()))
    assert {row.change_id: row.payload for row in found.collect()}[45] == '{"userId":"20","userName":"c"}'
