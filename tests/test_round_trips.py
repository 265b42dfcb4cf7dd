"""Round trips and brute-force checks for queries that SQL cannot state."""

from __future__ import annotations

import json
from eventyard.plans import jobs
from eventyard.plans.ingest import ingest_uploads
from eventyard.schemas import UPLOADS
from tests.helpers import at


def _python_compact_bytes(body: str):
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return len(json.dumps(value, separators=(",", ":"), ensure_ascii=False).encode("utf-8"))


def test_body_size_matches_a_python_round_trip(spark, small_folder):
    got = {r["arrival_seq"]: r["body_bytes"] for r in jobs.run_check_event_size(spark, small_folder).collect()}
    bodies = jobs._t(spark, small_folder, "requests").select("arrival_seq", "body").collect()
    for row in bodies:
        assert got[row["arrival_seq"]] == _python_compact_bytes(row["body"]), row["arrival_seq"]


def _xml(event: dict) -> str:
    children = []
    for key, value in event.items():
        text = json.dumps(value, separators=(",", ":")) if key == "payload" else value
        children.append(f"<{key}>{text.replace('&', '&amp;').replace('<', '&lt;')}</{key}>")
    return "<event>" + "".join(children) + "</event>"
