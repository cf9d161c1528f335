"""The whole ingest run: what one parse of each body gives equals the single steps."""

from __future__ import annotations

import uuid

from conftest import data_dir

from roadpulse.plans import ingest
from roadpulse.sources import tables


def test_run_writes_the_audit_and_snapshots_of_the_single_steps(spark, scratch_dir):
    # Made-up polls: an error, text that is no JSON, a list that is absent, and one without a zone name.
    odd = [
        (-1, None, '{"code":"ERROR","list":[{"conzoneName":"A","speed":"1"}]}'), (-2, None, "no json"), (-3, None, '{"code":"SUCCESS"}'),
        (-4, None, '{"code":"SUCCESS","list":[{"speed":"50"},{"speed":"-1"},7]}'), (-5, None, None),
    ]
    landed = tables.feed_polls(spark, data_dir("sf0.001"))
    polls = landed.select("poll_id", "polled_at", "body").unionByName(spark.createDataFrame(odd, "poll_id long, polled_at timestamp, body string"))
    root = f"{scratch_dir}/ingest-{uuid.uuid4().hex}"
    counts = ingest.run_ingest(polls, root, "one")["counts"]
    audit, want = ingest.read_audit(spark, f"{root}/audit"), ingest.poll_audit_of(polls)
    assert sorted(audit.select(*want.columns).collect(), key=str) == sorted(want.collect(), key=str)
    archive, want = ingest.read_ingest_archive(spark, root), ingest.typed_snapshots(polls)
    assert sorted(archive.select(*want.columns).collect(), key=str) == sorted(want.collect(), key=str)
    assert counts == {"readings_listed": ingest.feed.readings_from_polls(polls).count(), "readings_kept": ingest.valid_readings(polls).count()}
