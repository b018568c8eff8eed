"""Reports on made-up entries whose payloads are easily misread."""

from cdcweave.operators import reports
from cdcweave.plans.stream import change_entries
from tests.conftest import entry, feed, page_row


def test_copies_with_a_field_given_twice_are_compared(spark):
    rows = [page_row(i, [entry(1, "USER", "UPDATE", {"a": 1}), entry(2, "USER", "UPDATE", {"b": 1, "c": [2]})], page_no=i) for i in (0, 1)]
    twice = [row[:9] + (row[9].replace('{"a": 1}', '{"a": 1, "a": %d}' % i).replace('{"b": 1, "c": [2]}', ('{"b": 1, "c": [2]}', '{"c":[2],"b":1}')[i]),) for i, row in enumerate(rows)]
    found = reports.duplicate_change_ids(change_entries(feed(spark, twice)))
    assert {(row.change_id, row.copies, row.same_content) for row in found.collect()} == {(1, 2, False), (2, 2, True)}


def test_only_text_elements_are_activation_types(spark):
    entries = [entry(1, "ACTIVATION", "UPDATE", {"modifiedTypes": ["USER", 5, None, "USER", "5", {"a": 1}, True], "isForced": True}),
               entry(2, "ACTIVATION", "UPDATE", {"modifiedTypes": ["USER"]}), entry(3, "ACTIVATION", "UPDATE", {"modifiedTypes": "USER"}), entry(4, "ACTIVATION", "UPDATE", {})]
    found = reports.activation_types(change_entries(feed(spark, [page_row(1, entries)])))
    assert sorted(map(tuple, found.collect())) == [("5", 1, 1), ("USER", 2, 1)]
