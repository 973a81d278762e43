from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from shoplens import storage


def make_fake_session(master, conf):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_path_uses_shared_checkpoint_dir_on_cluster():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert storage.new_scratch_path(session, "model").startswith(
        "hdfs:///shared/model-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(make_fake_session(master, {}), "model")


def test_local_scratch_paths_share_one_temp_dir():
    session = make_fake_session("local[4]", {})
    first = storage.new_scratch_path(session, "table")
    second = storage.new_scratch_path(session, "table")
    assert first != second
    assert first.rpartition("/")[0] == second.rpartition("/")[0]


def test_store_does_not_overwrite_existing_dir(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        storage.store(spark.range(1), str(tmp_path))


def test_cleanup_removes_only_dirs_created_in_current_run(spark, tmp_path):
    (tmp_path / "inherited").mkdir()
    work_dirs = storage.RollingWorkDirs(kept=1)
    for name in ("inherited", "first", "second"):
        with work_dirs.adding(spark, str(tmp_path / name)):
            (tmp_path / name).mkdir(exist_ok=True)
    assert storage.list_names(spark, str(tmp_path)) == ["inherited", "second"]
