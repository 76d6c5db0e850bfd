"""Tables of a stream with very many small batches."""

import os

import pytest

from millrace.streaming import state


@pytest.fixture(autouse=True)
def small_levels(monkeypatch):
    monkeypatch.setattr(state, "MERGED", 3)


def run_epoch(spark, root, epoch, count=2):
    """Write as a micro-batch does; each row names its epoch."""
    tables = state.EpochTables(spark, root)
    rows = spark.range(count).selectExpr("id", f"{epoch}L as epoch", f"{epoch % 2}L as half").coalesce(1)
    tables.write("plain", rows, epoch)
    tables.write("cut", rows, epoch, partition_by=["half"])
    tables.commit(epoch, max_key=100 - epoch if epoch else 500)


def held(spark, root, name="plain", **options):
    return sorted(r.epoch for r in state.EpochTables(spark, root).read(name, **options).filter("id = 0").collect())


def test_many_epochs_use_few_folders(spark, tmp_path):
    root = str(tmp_path)
    for epoch in range(20):
        run_epoch(spark, root, epoch)
        if epoch in (2, 3, 9, 17, 19):
            assert held(spark, root) == held(spark, root, "cut") == list(range(epoch + 1))
            assert held(spark, root, exclude=epoch) == list(range(epoch))
    tables = state.EpochTables(spark, root)
    assert len(tables.folders()) <= 8 and tables.last_key("max_key") == 500
    assert len([f for f in os.listdir(f"{root}/plain") if f.startswith("batch_id")]) <= 3 * 6
    assert set(tables.read("cut").columns) == {"id", "epoch", "half"}


@pytest.mark.parametrize("stop_at", ["plain", "cut", "commits"])
def test_stopped_merge_loses_and_repeats_nothing(spark, tmp_path, monkeypatch, stop_at):
    root = str(tmp_path)
    for epoch in range(9):
        run_epoch(spark, root, epoch)
    write = state.write_batch

    def stopping(df, path, folder, *rest):
        if path.endswith(stop_at) and folder >= state.LEVEL_FOLDERS:
            write(df.limit(1), path, folder, *rest)  # a part of the folder, and no marker
            if stop_at != "commits":
                raise KeyboardInterrupt
        write(df, path, folder, *rest)

    with monkeypatch.context() as m:
        m.setattr(state, "write_batch", stopping)
        if stop_at == "commits":
            m.setattr(state.EpochTables, "_mark", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            run_epoch(spark, root, 9)
    assert held(spark, root) == held(spark, root, "cut") == list(range(9))
    run_epoch(spark, root, 9)  # the restarted stream replays the epoch
    run_epoch(spark, root, 9)  # even twice
    assert held(spark, root) == held(spark, root, "cut") == list(range(10))
