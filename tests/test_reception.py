"""From polled comments to the audience's verdict on each trailer."""

import datetime as dt
import json
import os

import numpy as np
import pandas as pd
from conftest import sample_dirs

from reelspark.plans import content_jobs
from reelspark.sources.stored import stored_table

# Made-up comments, long enough to count.
GOOD = "What a great film, I loved every scene of it and the music as well, really a joy to watch with friends."
BAD = "What a dull film, I hated every scene of it and the music as well, nobody should have to sit through this."


def poll(number, video, items, hour, source="live"):
    told = [{"id": i, "snippet": {"topLevelComment": {"snippet": {"textDisplay": t, "authorDisplayName": "a"}}}} for i, t in items or []]
    payload = json.dumps({"items": told}) if items is not None else '{"items": [{"id"'
    return number, source, f"https://video.example/watch?v={video}&t=1", payload, dt.datetime(2025, 11, 1, hour)


def test_reception_of_made_up_polls(spark, tmp_path):
    def by_word():
        """A stand-in classifier: sure about texts that say loved or hated."""
        return lambda texts: np.array([[9.0 * ("hated" in t), 0.0, 9.0 * ("loved" in t)] for t in texts])

    base, out = str(tmp_path / "in"), str(tmp_path / "out")
    rows = [poll(1, "x", [("1", BAD), ("2", "short"), (None, GOOD), ("3", None)], 1), poll(2, "x", [("1", GOOD), ("4", GOOD)], 2),
            poll(3, "x", [("4", BAD)], 1), poll(4, "y", [("1", BAD)], 1), poll(5, "z", [], 1), poll(6, "w", None, 1),
            poll(7, "y", [("9", GOOD.upper())], 1, "voted")]
    spark.createDataFrame(rows, "poll_id long, source string, video_url string, payload string, fetched_at timestamp") \
        .write.parquet(f"{base}/comment_polls.parquet")
    spark.read.parquet(os.path.join(sample_dirs()[0], "video_comments.parquet")).write.parquet(f"{base}/video_comments.parquet")
    want = {("live", "x", 3, 2, "positive"), ("live", "y", 1, 1, "negative"), ("live", "z", 0, 0, "no_data"), ("voted", "y", 1, 0, "no_data")}
    stored = []
    for _ in range(2):
        found = content_jobs.trailer_reception(spark, base, out, by_word).collect()
        assert {(r.source, r.video_id, r.polled, r.comments, r.label) for r in found} == want and len(found) == 4
        stored.append(sorted(map(str, stored_table(spark, out, "comments").collect())))
    assert stored[0] == stored[1] and sum(GOOD in r or BAD in r for r in stored[0]) == 2
    assert [r.poll_id for r in stored_table(spark, out, "rejected_polls").collect()] == [6]


def test_all_readable_polls_are_counted(spark):
    for base in sample_dirs():
        ids = {}
        for p in pd.read_parquet(os.path.join(base, "comment_polls.parquet")).itertuples():
            try:
                items = json.loads(p.payload)["items"]
            except (TypeError, ValueError):
                continue
            ids.setdefault((p.source, p.video_url.split("v=")[-1].split("&")[0]), set()).update(i["id"] for i in items)
        found = content_jobs.trailer_reception(spark, base).collect()
        assert {(r.source, r.video_id): r.polled for r in found} == {k: len(v) for k, v in ids.items()}
        assert all(r.comments <= r.polled and (r.average is None) == (r.comments == 0) for r in found)
