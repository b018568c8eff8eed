"""Continuous capture over a landing folder of built pages (ids and names are made up)."""

import glob

from cdcweave.operators import shred
from cdcweave.plans.jobs import new_lake
from tests.conftest import feed, page_row, user


def test_a_page_is_parsed_once(spark, capsys):
    pages = feed(spark, [page_row(1, [user(1, "CREATE", 10, "a")])])
    shred.parse_pages(pages).explain()
    assert capsys.readouterr().out.count("from_json(StructField(entries") == 1
    shred.shred_entries(pages).explain()
    assert capsys.readouterr().out.count("from_json(StructField(entries") == 1
