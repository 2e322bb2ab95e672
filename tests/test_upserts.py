"""Keyed tables written batch by batch, with replays and crashes."""

import os
import random

import pytest

from martlens.streaming.upserts import current, upsert


@pytest.mark.parametrize("every", [1, 3, 100])
def test_newest_rows_win_after_replays_and_crashes(spark, tmp_path, every):
    rng, table, expected = random.Random(every), f"{tmp_path}/table", {}
    for epoch in range(9):
        changed = {(day, rng.choice("ab")): rng.randrange(100) for day in rng.sample(range(5), epoch % 3)}
        rows = spark.createDataFrame([(*key, value) for key, value in changed.items()], "day int, category string, units int")
        if epoch == 5:  # a first attempt that wrote other rows and stopped in the middle of a snapshot
            upsert(rows.withColumn("units", rows.units + 1), epoch, table, ["day", "category"], every)
            marker = f"{table}/snapshots/{epoch - 1}/_SUCCESS"
            if os.path.exists(marker):
                os.rename(marker, f"{tmp_path}/lost")
        upsert(rows, epoch, table, ["day", "category"], every)
        expected |= changed
        assert {(r.day, r.category): r.units for r in current(spark, table, ["day", "category"]).collect()} == expected
    snapshots = os.listdir(f"{table}/snapshots") if every < 100 else []
    assert len(snapshots) == {1: 8, 3: 2, 100: 0}[every]
    # A reader opens the last snapshot and what came after it.
    folders = {f.rsplit("/", 2)[1] for f in current(spark, table, ["day", "category"]).inputFiles()}
    assert len(folders) <= every + 1
