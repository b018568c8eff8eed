"""The one-plan merge equals a plain page-by-page fold on random feeds (made-up ids and names)."""

import random

from pyspark.sql import functions as F

from cdcweave.plans.stream import capture_table, change_entries, replay_long
from cdcweave.specs import STREAM_SPECS, spec_by_table
from tests.conftest import entry, feed, page_row, user_dim

USER = spec_by_table(STREAM_SPECS, "user")
ACTIONS = ["CREATE", "UPDATE", "UPDATE", "DELETE", None, "Delete"]


def random_feed(rng):
    pages, fetch = [], 0
    for cycle in (1, 2):
        for customer, tenant, order in ((1, 11, 1), (1, 12, 2), (2, 21, 3)):
            for page_no in range(rng.randint(0, 2)):
                fetch += 1
                entries = []
                for pos in range(rng.randint(0, 6)):
                    cid = rng.choice([None] + [rng.randint(1, 30)] * 6)
                    key = rng.choice(["1", "2", "3", "4", "x4", None])
                    payload = {"userId": key} if key is not None else {}
                    if rng.random() < 0.8:
                        payload["userName"] = rng.choice(["a", "b", "c", " b "])
                    if rng.random() < 0.15:
                        payload["isDeleted"] = True
                    entries.append(entry(cid, rng.choice(["USER"] * 5 + ["user"]), rng.choice(ACTIONS), payload))
                pages.append((page_row(fetch, entries, cycle=cycle, customer=customer, tenant=tenant,
                                       pair_order=order, page_no=page_no), (cycle, order, page_no, fetch), entries, customer))
    return pages


def brute_force(pages, stored):
    state = {(c, k): [n, d] for c, k, n, d in stored}
    counts = {"inserted": 0, "updated": 0, "deleted": 0}
    for _, _, entries, customer in sorted(pages, key=lambda p: p[1]):
        winners = {}
        for pos, e in enumerate(entries):
            if e.get("entityType") != "USER":
                continue
            p = e["machine"]
            raw = p.get("userId")
            key = int(raw) if raw is not None and raw.isdigit() else None
            cid = int(e["id"]) if e.get("id") is not None else None
            rank = (cid is not None, cid or 0, pos)
            g = (customer, key)
            if g not in winners or rank > winners[g][0]:
                winners[g] = (rank, e, key)
        for (cust, key), (_, e, _) in winners.items():
            p = e["machine"]
            tomb = e["action"] == "DELETE" or p.get("isDeleted") is True
            name = p.get("userName")
            if e["action"] is None or key is None or (not tomb and name is None):
                continue
            cur = state.get((cust, key))
            if tomb:
                if cur is not None and not cur[1]:
                    cur[1] = True
                    counts["deleted"] += 1
            elif cur is None:
                state[(cust, key)] = [name, False]
                counts["inserted"] += 1
            elif cur[1] or cur[0] != name:
                state[(cust, key)] = [name, False]
                counts["updated"] += 1
    return sorted((c, k, n, d) for (c, k), (n, d) in state.items()), counts


def test_merge_equals_page_by_page_fold(spark):
    for seed in range(6):
        rng = random.Random(seed)
        pages = random_feed(rng)
        stored = [(1, 1, "a", False), (1, 2, "b", True), (2, 3, "c", False)]
        fp = feed(spark, [p[0] for p in pages])
        st = user_dim(spark, stored)
        got = sorted(tuple(r) for r in capture_table(fp, USER, st).collect())
        expected, counts = brute_force(pages, stored)
        assert got == expected, f"seed {seed}"
        r = replay_long(change_entries(fp), (USER,), {"user": st})
        c = F.col("change")
        row = r.agg(F.count_if(c == "inserted").alias("i"),
                    F.count_if((c == "updated") | (c == "revived")).alias("u"),
                    F.count_if(c == "deleted").alias("d")).first()
        assert (row.i, row.u, row.d) == (counts["inserted"], counts["updated"], counts["deleted"]), f"seed {seed}"


def test_applying_twice_equals_once_and_batches_compose(spark):
    rng = random.Random(42)
    pages = random_feed(rng)
    stored = [(1, 1, "a", False)]
    fp = feed(spark, [p[0] for p in pages])
    once = capture_table(fp, USER, user_dim(spark, stored))
    first = capture_table(fp.where("cycle_no = 1"), USER, user_dim(spark, stored))
    second = capture_table(fp.where("cycle_no = 2"), USER, first)
    assert sorted(once.collect()) == sorted(second.collect())
    assert sorted(capture_table(fp.unionAll(fp), USER, user_dim(spark, stored)).collect()) == sorted(once.collect())


def test_replay_does_not_depend_on_segment_size(spark):
    from cdcweave.operators.merge import replay
    from cdcweave.plans.stream import merge_keys_long, page_winners, stage_long, stream_step
    rng = random.Random(7)
    pages = random_feed(rng)
    fp = feed(spark, [p[0] for p in pages])
    stored = user_dim(spark, [(1, 1, "a", False), (1, 2, "b", True)]).selectExpr(
        "'user' AS table_name", "customer_id", "user_id AS k0", "name AS d0", "is_deleted")
    good = page_winners(stage_long(change_entries(fp), (USER,)), USER).where("reject_reason IS NULL")
    good = good.withColumn("_step", stream_step())
    keys = merge_keys_long(USER)
    results = []
    for segs in ([("cycle_no", None)], [("cycle_no", None), ("pair_order", None), ("page_no", 1)],
                 [("cycle_no", 1), ("pair_order", None), ("page_no", 1024)]):
        r = replay(good, stored, keys, ["d0"], F.col("_step"), segments=segs)
        results.append(sorted((x.customer_id, x.k0, str(x.step), x.change, x.prev_d0) for x in r.collect()))
    assert results[0] == results[1] == results[2]


def test_collapsed_changes_apply_like_the_fold(spark):
    from cdcweave.operators.merge import apply_collapsed, collapse_for_merge
    from cdcweave.plans.stream import merge_keys_long, page_winners, stage_long, stream_step
    for seed in range(4):
        rng = random.Random(100 + seed)
        pages = random_feed(rng)
        fp = feed(spark, [p[0] for p in pages])
        stored = user_dim(spark, [(1, 1, "a", False), (1, 2, "b", True), (2, 3, "c", False)])
        good = page_winners(stage_long(change_entries(fp), (USER,)), USER).where("reject_reason IS NULL")
        changes = collapse_for_merge(good.withColumnRenamed("k0", "user_id").withColumnRenamed("d0", "name"),
                                     ["customer_id", "user_id"], ["name"], stream_step())
        got = sorted(tuple(r) for r in apply_collapsed(stored, changes, ["customer_id", "user_id"], ["name"]).collect())
        want = sorted(tuple(r) for r in capture_table(fp, USER, stored).collect())
        assert got == want, f"seed {seed}"
