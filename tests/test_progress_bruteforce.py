"""Progress jobs against a direct walk over the landed rows, cycle by cycle."""

import json
import os
import re

import pytest

from cdcweave.plans import queries as q

DIGITS = re.compile(r"^[0-9]+$")


def pid(v):
    return int(v) if isinstance(v, str) and DIGITS.match(v) else None


def load(spark, root):
    feed = {r.fetch_id: r for r in spark.read.parquet(f"{root}/feed_pages.parquet").collect()}
    reg = spark.read.parquet(f"{root}/registry_pages.parquet").collect()
    cursor = {}
    for r in spark.read.parquet(f"{root}/change_cursor.parquet").collect():
        cursor[(r.customer_id, r.tenant_id)] = max(cursor.get((r.customer_id, r.tenant_id), 0), r.next_change_offset)
    heads, rows_per_cycle = {}, {}
    for r in reg:
        for e in json.loads(r.body).get("entries", []):
            c, t = pid(e.get("customerId")), pid(e.get("tenantId"))
            if c is None or t is None:
                continue
            rows_per_cycle[r.cycle_no] = rows_per_cycle.get(r.cycle_no, 0) + 1
            k = (r.cycle_no, c, t)
            heads[k] = max(heads.get(k, 0), pid(e.get("lastChangeId")) or 0)
    return feed, reg, cursor, heads, rows_per_cycle


def moved_to(page, heads):
    if page.status == 200:
        body = json.loads(page.body) if page.body and page.body.strip() else {}
        n = body.get("nextOffset")
        return n if isinstance(n, int) else page.start_offset
    h = heads.get((page.cycle_no, page.customer_id, page.tenant_id))
    return None if h is None else h + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_progress_jobs(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    if not os.path.isdir(root):
        pytest.skip(scale)
    feed, reg, cursor, heads, rows_per_cycle = load(spark, root)
    pages = sorted(feed.values(), key=lambda p: (p.cycle_no, p.pair_order, p.page_no, p.fetch_id))

    # offset_commit and page_chain_breaks: walk each pair's pages in order
    offs = {k: v for k, v in cursor.items()}
    breaks = []
    for p in pages:
        k = (p.customer_id, p.tenant_id)
        cur = offs.get(k, 1)
        if p.start_offset != cur:
            breaks.append((p.fetch_id, p.customer_id, p.tenant_id, p.start_offset, cur))
        m = moved_to(p, heads)
        offs[k] = max(cur, m) if m is not None else cur
    got = {(r.customer_id, r.tenant_id): r.next_change_offset for r in q.offset_commit(spark, root).collect()}
    assert got == offs
    assert sorted(tuple(r) for r in q.page_chain_breaks(spark, root).collect()) == sorted(breaks)

    # pending_ranges: offset at the start of each cycle
    got = {(r.cycle_no, r.customer_id, r.tenant_id): (r.head, r.from_offset, r.pull)
           for r in q.pending_ranges(spark, root).collect()}
    want = {}
    for (cyc, c, t), h in heads.items():
        start = cursor.get((c, t), 1)
        for p in pages:
            if (p.customer_id, p.tenant_id) == (c, t) and p.cycle_no < cyc:
                m = moved_to(p, heads)
                if m is not None:
                    start = max(start, m)
        want[(cyc, c, t)] = (h, start, h >= start)
    assert got == want

    stale = sorted((r.cycle_no, r.customer_id, r.tenant_id, r.head, r.from_offset)
                   for r in q.stale_registry_rows(spark, root).collect())
    assert stale == sorted((c, cu, t, h, f) for (c, cu, t), (h, f, pull) in want.items() if not pull)

    # registry_offset_commit: cycles in order
    progressed = {p.cycle_no for p in pages
                  if p.status == 410 or (p.status == 200 and moved_to(p, heads) > p.start_offset)}
    reg_by_cycle = {}
    for r in reg:
        body = json.loads(r.body)
        n = body.get("nextOffset")
        nxt = n if isinstance(n, int) else r.start_offset
        if r.cycle_no not in reg_by_cycle or r.start_offset > reg_by_cycle[r.cycle_no][0]:
            reg_by_cycle[r.cycle_no] = (r.start_offset, nxt)
    value = min(r.start_offset for r in reg)
    for cyc in sorted(reg_by_cycle):
        if cyc in progressed or rows_per_cycle.get(cyc, 0) >= 1000:
            value = reg_by_cycle[cyc][1]
    assert q.registry_offset_commit(spark, root).first().next_seq_offset == value

    # known_pairs
    cycles = sorted({p.cycle_no for p in pages})
    known, want = set(cursor), set()
    for cyc in cycles:
        for p in pages:
            if p.cycle_no == cyc and (p.status == 410 or (p.status == 200 and moved_to(p, heads) > p.start_offset)):
                known.add((p.customer_id, p.tenant_id))
        for rank, (c, t) in enumerate(sorted(known), start=1):
            want.add((cyc, c, t, rank))
    assert set(tuple(r) for r in q.known_pairs(spark, root).collect()) == want

    # backlog_per_pair
    last = {}
    for (cyc, c, t), h in heads.items():
        last[(c, t)] = max(last.get((c, t), 0), h)
    got = {(r.customer_id, r.tenant_id): (r.last_head, r.backlog) for r in q.backlog_per_pair(spark, root).collect()}
    assert got == {k: (last.get(k), None if k not in last else max(last[k] + 1 - v, 0)) for k, v in offs.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pull_plan_reconciles_with_the_landed_pulls(spark, data_dir, scale):
    # The landed tables were pulled every cycle for every pair with a saved offset, and the global
    # catalogue in the cycles whose gate opened, so the plan must match them exactly.
    root = os.path.join(data_dir, scale)
    if not os.path.isdir(root):
        pytest.skip(scale)
    plan = q.catalogue_pull_plan(spark, root).collect()
    assert len(plan) == spark.read.parquet(f"{root}/registry_pages.parquet").select("cycle_no").distinct().count()
    for r in plan:
        assert r.global_expected == r.global_landed
        assert r.missing_tenants == 0 and r.unexpected_tenants == 0
        assert r.tenant_expected == r.tenant_landed
