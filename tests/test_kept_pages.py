"""What a batch keeps of its pages and pulls (made up for the tests)."""

from cdcweave.operators import audit as audit_ops
from cdcweave.operators import shred
from cdcweave.plans import jobs
from cdcweave.plans.stream import change_entries
from tests.conftest import feed, page_row, user


def test_paging_fields_alone_tell_problems_and_offsets(spark):
    # Deliberately damaged pages beside a good one.
    rows = [page_row(1, [user(43, "CREATE", 30, "a")])]
    rows += [(2, 1, 1, 2, 1, 1, 1, 503, None, None), (7, 1, 1, 2, 1, 6, 1, 410, None, None)]
    bodies = ['{"entries": [', '{"entries": [], "nextOffset": "soon"}', "[1, 2]", '{"entries": [5, {"id": "1"}], "nextOffset": 9}',
              '{"entries": "none", "nextOffset": "8"}', " ", '{"nextOffset": {"a": 1}}', "null", None]
    rows += [(10 + i, 1, 1, 2, 1, 10 + i, 3, 200, None, body) for i, body in enumerate(bodies)]
    whole, paging = shred.parse_pages(feed(spark, rows)), shred.parse_paging(feed(spark, rows))
    for derive in (shred.problems_of_parsed, shred.next_offsets_of_parsed):
        assert sorted(map(str, derive(paging).collect())) == sorted(map(str, derive(whole).collect()))
    assert "entries" not in paging.schema["page"].dataType.names


def test_audited_rows_are_counted_from_repeated_keys(spark):
    pages = [page_row(1, [user(43, "CREATE", 30, "a"), user(44, "UPDATE", 20, "b"), user(None, "UPDATE", 20, "no id")]),
             *2 * [page_row(3, [user(44, "UPDATE", 20, "later"), user(45, "UPDATE", 20, "d"), user(46, "UPDATE", 20, "e")], page_no=1)]]
    entries, stored = change_entries(feed(spark, pages)), change_entries(feed(spark, [page_row(9, [user(43, "CREATE", 30, "a"), user(46, "CREATE", 30, "a")])]))
    for audit in (None, stored):
        settled = audit_ops.settled_keys(entries, audit)
        well_formed = entries.where(audit_ops.is_well_formed()).count()
        assert audit_ops.unsettled_count(well_formed, settled) == audit_ops.unsettled(entries, settled).count() == (4 if audit is None else 2)


def test_pulls_in_one_file_are_parsed_by_all_cores(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(jobs, "_catalogue_batch", lambda lake, batch, *frames: seen.extend(frame.rdd.getNumPartitions() for frame in frames))
    pulls = spark.range(100).coalesce(1)
    jobs.catalogue_batch(None, 1, pulls, pulls, pulls)
    assert seen == [spark.sparkContext.defaultParallelism] * 3
