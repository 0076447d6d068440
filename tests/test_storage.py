"""Tests for workspaces, the writer lock, batch folders and the metadata row limit."""

import time
from pathlib import Path

import pytest

from siltbed import BatchFolder, DeadlineError
from siltbed.metadata import collect_metadata, pinned
from siltbed.storage import Storage, Workspace
from siltbed.table.lock import WriterLock


@pytest.fixture
def storage(spark, tmp_path):
    return Storage(spark, str(tmp_path))


def test_workspace_is_created_in_checkpoint_dir_and_removed_on_exit(spark):
    with Workspace(spark) as workspace:
        assert Path(workspace.root).parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
        assert workspace.save(spark.range(3)).count() == 3
    assert not Path(workspace.root).exists()


def test_workspace_rejects_deletes_outside_its_root(spark, tmp_path):
    workspace = Workspace(spark)
    for outside_path in (
        str(tmp_path),
        workspace.url(".."),
        f"{workspace.root}-sibling",
    ):
        with pytest.raises(PermissionError):
            workspace.remove(outside_path)


def test_write_text_does_not_overwrite_existing_file(storage):
    storage.write_text("a/b.json", "größe")
    with pytest.raises(FileExistsError):
        storage.write_text("a/b.json", "other")
    assert storage.read_text("a/b.json") == "größe"


def test_renewed_lock_blocks_other_writers_beyond_initial_lease(storage):
    with WriterLock(storage, lease_seconds=1) as lock:
        with pytest.raises(TimeoutError), WriterLock(
            storage, lease_seconds=1, wait_seconds=1.5
        ):
            pass
        lock.check()
    with WriterLock(storage, wait_seconds=0):
        pass


def test_killed_writer_heartbeat_expires_without_being_deleted(storage):
    storage.touch("_writers/killed/heartbeat")
    start_time = time.monotonic()
    with WriterLock(storage, lease_seconds=0.5):
        assert time.monotonic() - start_time > 0.4
    assert storage.exists("_writers/killed/heartbeat")


def test_lock_check_fails_after_lease_expires(storage, monkeypatch):
    monkeypatch.setattr(WriterLock, "_renew", lambda *args: None)
    with WriterLock(storage, lease_seconds=0.1) as lock, pytest.raises(TimeoutError):
        time.sleep(0.2)
        lock.check()


def test_writer_past_deadline_loses_lock_and_fails_check(storage):
    with WriterLock(storage, deadline_seconds=1) as stale_lock:
        with WriterLock(storage, wait_seconds=30):
            assert stale_lock.seconds_left() <= 0
        with pytest.raises(DeadlineError):
            stale_lock.check()


def test_batch_write_is_idempotent_and_replaces_incomplete_batch(spark, tmp_path):
    folder = BatchFolder(spark, str(tmp_path))
    folder.write(spark.range(5), 0)
    (tmp_path / "batch-0" / "_SUCCESS").unlink()
    for n_rows in (2, 3):
        folder.write(spark.range(n_rows), 0)
    assert folder.names() == ["0"]
    assert folder.read(spark.range(0).schema).count() == 2


@pytest.mark.parametrize("fetch", [collect_metadata, pinned])
def test_oversized_metadata_raises_instead_of_truncating(spark, fetch):
    fetch(spark.range(10), limit=10)
    with pytest.raises(ValueError, match="too many"):
        fetch(spark.range(11), limit=10)
