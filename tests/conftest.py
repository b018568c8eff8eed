import json
import os
import tempfile

import pytest

from cdcweave.session import build_session
from cdcweave.sources.landed import LANDED_SCHEMAS


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="cdcweave-tests",
                      extra_conf={"spark.sql.shuffle.partitions": "8"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None) and not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cdcweave-test-"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def entry(change_id, entity_type, action, payload, human=None, changed_at="2026-09-01T00:00:00Z"):
    e = {"id": None if change_id is None else str(change_id), "entityType": entity_type, "action": action,
         "entityId": None, "activationId": "1", "txnId": "1", "changedAt": changed_at, "changedBy": "7",
         "machine": payload, "human": human or {}}
    return {k: v for k, v in e.items() if v is not None or k in ("action",)}


def user(change_id, action, user_id, name=None, **extra):
    p = {"userId": None if user_id is None else str(user_id)}
    if name is not None:
        p["userName"] = name
    p.update(extra)
    return entry(change_id, "USER", action, p)


def page_row(fetch_id, entries, cycle=1, customer=1, tenant=2, pair_order=1, page_no=0, start=1,
             next_offset=None, status=200):
    body = None
    if status == 200:
        ids = [int(e["id"]) for e in entries if e.get("id", "").isdigit()]
        nxt = next_offset if next_offset is not None else (max(ids) + 1 if ids else start)
        body = json.dumps({"entries": entries, "startOffset": start, "limit": 1000, "nextOffset": nxt,
                           "hasMore": False})
    return (fetch_id, cycle, customer, tenant, pair_order, page_no, start, status, None, body)


def feed(spark, rows):
    return spark.createDataFrame(rows, LANDED_SCHEMAS["feed_pages"])


def user_dim(spark, rows):
    return spark.createDataFrame(rows, LANDED_SCHEMAS["user_dim"])
