"""Declaration checks, page validation, and catalogue merges on small built inputs (made-up ids)."""

import datetime as dt
import json

import pytest

from cdcweave.operators.shred import page_validation
from cdcweave.plans import catalogue as cat
from cdcweave.plans.jobs import BadPagesError, new_lake, stream_batch
from cdcweave.sources import Landed
from cdcweave.sources.landed import LANDED_SCHEMAS
from cdcweave.specs import (
    CATALOGUE_SPECS,
    STREAM_SPECS,
    ColumnSpec,
    SpecError,
    TableSpec,
    spec_by_table,
    validate_context,
    validate_specs,
)
from tests.conftest import feed, page_row, user

T = dt.datetime(2026, 9, 1, 0, 0, 0)


def test_shipped_declarations_are_valid():
    validate_specs(STREAM_SPECS)
    validate_specs(CATALOGUE_SPECS)


@pytest.mark.parametrize("specs", [
    [],
    [STREAM_SPECS[0], STREAM_SPECS[0]],
    [TableSpec("t", (), entity_type="USER")],
    [TableSpec("bad-name", (ColumnSpec("a", ("a",)),), entity_type="USER")],
    [TableSpec("t", (ColumnSpec("a b", ("a",)),), entity_type="USER")],
    [TableSpec("t", (ColumnSpec("a", ("x.y",)),), entity_type="USER")],
    [TableSpec("t", (ColumnSpec("a", ("a",), "BIG INT"),), entity_type="USER")],
    [TableSpec("t", (ColumnSpec("a", ("a",)),), entity_type="USER", entry_filter="1=1; drop")],
    [TableSpec("t", (ColumnSpec("a", ("a",)),), object_type="Provider/x", scoped=False)],
    [TableSpec("t", (ColumnSpec("a", ()),), entity_type="USER")],
])
def test_invalid_declarations_are_rejected(specs):
    with pytest.raises(SpecError):
        validate_specs(specs)


def test_context_ids_must_be_plain():
    validate_context({"customer_id": "1", "tenant_id": "a.b-c_1"})
    with pytest.raises(SpecError):
        validate_context({"customer_id": "1&x=2"})


def test_page_validation_reasons(spark):
    rows = [page_row(1, [user(43, "CREATE", 30, "a")]),
            (2, 1, 1, 2, 1, 1, 1, 503, None, None),
            (3, 1, 1, 2, 1, 2, 1, 200, None, '{"entries": ['),
            (4, 1, 1, 2, 1, 3, 1, 200, None, '{"entries": [], "nextOffset": "soon"}'),
            (5, 1, 1, 2, 1, 4, 1, 200, None, "  "),
            (6, 1, 1, 2, 1, 5, 1, 410, None, None)]
    got = sorted((r.fetch_id, r.reason) for r in page_validation(feed(spark, rows)).collect())
    assert got == [(2, "bad_status"), (3, "bad_body"), (4, "bad_next")]


def test_bad_page_fails_the_batch_before_any_write(spark, tmp_path):
    rows = [page_row(1, [user(43, "CREATE", 30, "a")]), (2, 1, 1, 2, 1, 1, 1, 503, None, None)]
    lake = new_lake(spark, "bad")
    reg = spark.createDataFrame([], LANDED_SCHEMAS["registry_pages"])
    L = Landed(spark, str(tmp_path))
    with pytest.raises(BadPagesError):
        stream_batch(lake, 1, L, feed(spark, rows), reg)
    assert lake.commits() == [] and lake.writes == 0


def pulls(spark, rows):
    out = []
    for i, (cycle, at, otype, body) in enumerate(rows, start=1):
        out.append((i, cycle, otype, 3, None, at, json.dumps(body)))
    return spark.createDataFrame(out, LANDED_SCHEMAS["catalogue_pulls"])


def model(mid, name, provider, deleted=None):
    v = {"modelCatalogueId": str(mid), "name": name, "providerCatalogueId": str(provider)}
    if deleted is not None:
        v["isDeleted"] = deleted
    return v


def test_catalogue_rename_add_tombstone_and_absence(spark):
    spec = spec_by_table(CATALOGUE_SPECS, "model")
    p = pulls(spark, [
        (1, T, "modelcatalogue", {"a": model(1001, "m1", 901), "b": model(1003, "m3", 901)}),
        (2, T + dt.timedelta(seconds=600), "modelcatalogue",
         {"x": model(1001, "m1-b", 901), "y": model(1002, "m2", 902), "z": model(1003, "m3", 901, True)}),
        (3, T + dt.timedelta(seconds=900), "modelcatalogue", {}),
        (4, T + dt.timedelta(seconds=990), "providercatalogue", {"p": {"providerCatalogueId": "5", "name": "p"}}),
    ])
    got = sorted(tuple(r) for r in cat.capture_catalogue(p, spec).collect())
    assert got == [(1001, "m1-b", 901, False), (1002, "m2", 902, False), (1003, "m3", 901, True)]
    cursors = {r.object_type: r.next_updated_since for r in cat.cursor_commit(p).collect()}
    assert cursors["modelcatalogue"] == T + dt.timedelta(seconds=540)


def test_catalogue_poison_and_in_body_order(spark):
    spec = spec_by_table(CATALOGUE_SPECS, "provider")
    body = {"1": {"name": "keyless"}, "2": {"providerCatalogueId": "x9", "name": "bad"},
            "3": {"providerCatalogueId": "7", "name": "first"}, "4": {"providerCatalogueId": "7", "name": "second"},
            "5": {"providerCatalogueId": "8"}, "6": {"providerCatalogueId": "9", "name": "t", "isDeleted": "true"}}
    got = sorted(tuple(r) for r in cat.capture_catalogue(pulls(spark, [(1, T, "providercatalogue", body)]), spec).collect())
    assert got == [(7, "second", False)]


def test_tenant_snapshots_are_stamped_with_the_pull_customer(spark):
    spec = spec_by_table(CATALOGUE_SPECS, "tenant")
    rows = [(1, 1, 5, 2, T, json.dumps({"2": {"tenantId": "2", "name": "t2"}})),
            (2, 2, 5, 2, T + dt.timedelta(days=3), json.dumps({"2": {"tenantId": "2", "name": "t2-renamed"}})),
            (3, 2, 6, 3, T + dt.timedelta(days=3), json.dumps({}))]
    tp = spark.createDataFrame(rows, LANDED_SCHEMAS["tenant_pulls"])
    assert sorted(tuple(r) for r in cat.capture_catalogue(tp, spec).collect()) == [(5, 2, "t2-renamed", False)]
    changes = sorted((r.pull_id, r.change) for r in cat.tenant_snapshot_changes(tp).collect())
    assert changes == [(1, "inserted"), (2, "renamed")]


def test_one_parse_validation_agrees_with_page_validation(spark):
    from cdcweave.operators.shred import parse_pages, problems_of_parsed
    rows = [page_row(1, [user(43, "CREATE", 30, "a")]),
            (2, 1, 1, 2, 1, 1, 1, 503, None, None),
            (3, 1, 1, 2, 1, 2, 1, 200, None, '{"entries": ['),
            (4, 1, 1, 2, 1, 3, 1, 200, None, '{"entries": [], "nextOffset": "soon"}'),
            (5, 1, 1, 2, 1, 4, 1, 200, None, "[1, 2]"),
            (6, 1, 1, 2, 1, 5, 1, 410, None, None)]
    got = sorted((r.fetch_id, r.reason) for r in problems_of_parsed(parse_pages(feed(spark, rows))).collect())
    assert got == sorted((r.fetch_id, r.reason) for r in page_validation(feed(spark, rows)).collect())
    assert got == [(2, "bad_status"), (3, "bad_body"), (4, "bad_next")]
