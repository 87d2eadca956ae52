from pathlib import Path

import pytest

from staygrid.session import run_concurrently
from staygrid.storage.location import Location
from staygrid.storage.tables import StageStore, commit_version, read_table, write_table


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path / "with space"))


def test_uncommitted_version_is_never_read(spark, folder):
    write_table(spark.range(3), folder)

    def fail_before_commit(location):
        spark.range(9).write.parquet(location.path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        commit_version(folder, fail_before_commit)
    assert read_table(folder).count() == 3


def test_concurrent_writes_are_isolated(spark, folder):
    written_dfs = run_concurrently(
        spark, lambda _: write_table(spark.range(5), folder), range(4)
    )
    assert [df.count() for df in written_dfs] == [5] * 4


def test_stage_cache_hits_only_with_same_settings_and_without_force(spark, folder):
    StageStore(folder, {"age_min": 18}).save("stays", spark.range(1))
    assert StageStore(folder, {"age_min": 18}).find("stays") is not None
    assert StageStore(folder, {"age_min": 40}).find("stays") is None
    assert StageStore(folder, {"age_min": 18}, force=True).find("stays") is None


@pytest.mark.parametrize("replaced", range(3))
def test_fingerprint_detects_same_size_file_replacement(folder, replaced):
    part_files = [Path(folder.path) / f"day={day}" / "part-0" for day in range(3)]
    for part_file in part_files:
        part_file.parent.mkdir(parents=True)
        part_file.write_text("one")
    before = folder.fingerprint()
    assert folder.fingerprint() == before
    part_files[replaced].write_text("two")
    assert folder.fingerprint() != before
