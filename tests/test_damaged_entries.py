"""One damaged element of a page costs that element only."""

import json

from pyspark.sql import functions as F

from cdcweave.functions.parse import parse_plain_id
from cdcweave.operators import reports, shred
from cdcweave.sources.landed import LANDED_SCHEMAS

from tests.conftest import feed, page_row, user


def test_good_entries_survive_elements_that_are_no_objects(spark):
    # A deliberately damaged page: a text, a number and a null among two good entries.
    row = list(page_row(1, [user(5, "CREATE", 1, "Ann")]))
    body = json.loads(row[-1])
    body["entries"] = [body["entries"][0], "text", 7, None, json.loads(json.dumps(body["entries"][0]).replace('"5"', '"6"'))]
    row[-1] = json.dumps(body)
    pages = feed(spark, [tuple(row)])
    for found in (shred.shred_changes(pages), shred.typed_entries(shred.entries_of_parsed(shred.parse_pages(pages)))):
        assert {r.position: r.change_id for r in found.collect() if r.change_id} == {0: 5, 4: 6}
        assert found.where("change_id is not null and payload is null").count() == 0


def test_registry_rows_survive_elements_that_are_no_objects(spark):
    names = [field.name for field in spark.createDataFrame([], LANDED_SCHEMAS["registry_pages"]).schema]
    body = json.dumps({"entries": ["damaged", {"seq": "1", "customerId": "2", "tenantId": "3", "lastChangeId": "4"}]})
    values = {"fetch_id": 1, "cycle_no": 1, "start_offset": 1, "fetched_at": None, "body": body}
    pages = spark.createDataFrame([tuple(values[name] for name in names)], LANDED_SCHEMAS["registry_pages"])
    assert [(r.customer_id, r.last_change_id) for r in shred.registry_entries(pages).collect()] == [(2, 4)]


def test_ids_with_a_final_newline_are_no_ids(spark):
    rows = spark.createDataFrame([("12\n",), ("12",)], "id string").select(parse_plain_id(F.col("id")).alias("id"))
    assert [r.id for r in rows.collect()] == [None, 12]


def test_a_usable_copy_counts_when_the_first_lacks_its_author(spark):
    entries = [user(5, "CREATE", 1, "Ann"), user(5, "CREATE", 1, "Ann")]
    entries[0].pop("changedBy")
    found = reports.top_actors(shred.shred_changes(feed(spark, [page_row(1, entries)]))).collect()
    assert [(r.changed_by, r.changes) for r in found] == [(7, 1)]
