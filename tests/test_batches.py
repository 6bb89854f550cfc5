import glob
import os

import pytest

from tickforge.streaming import batches
from tickforge.streaming.batches import add_batch, read_batches


def _values(spark, path):
    return sorted(r[0] for r in read_batches(spark, path, "x long").collect())


def _add(spark, path, batch_id, rows=None):
    values = [(batch_id,)] if rows is None else rows
    add_batch(spark.createDataFrame(values, "x long").coalesce(1), batch_id, path)


def test_many_batches_stay_in_few_folders(spark, scratch, monkeypatch):
    monkeypatch.setattr(batches, "LEVELS", 3)
    path = f"{scratch}/t"
    assert _values(spark, path) == []
    for k in range(18):
        _add(spark, path, k, [] if k % 5 == 3 else None)
        assert _values(spark, path) == [x for x in range(k + 1) if x % 5 != 3]
    # Two full runs of eight batches, and a folder for each shorter length.
    assert len(glob.glob(f"{path}/place=*")) == 2 + 3


@pytest.mark.parametrize("number", [1, 3, 4, 8])
def test_repeated_batch_replaces_its_rows(spark, scratch, number):
    path = f"{scratch}/t"
    for k in range(number):
        _add(spark, path, k)
    _add(spark, path, number - 1, [(100,)])
    assert _values(spark, path) == [*range(number - 1), 100]


def test_write_that_broke_off_loses_nothing(spark, scratch):
    path = f"{scratch}/t"
    for k in range(4):
        _add(spark, path, k)
    # As after a crash: the folder of batches 1 to 4 has rows, but no success marker.
    os.rename(f"{path}/place=2/_SUCCESS", f"{scratch}/marker")
    assert _values(spark, path) == [0, 1, 2]
    _add(spark, path, 3)
    assert _values(spark, path) == [0, 1, 2, 3]
