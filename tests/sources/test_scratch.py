from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from rollbook.session import run_concurrently
from rollbook.sources.scratch import materialize, new_scratch_path, scratch_scope


def get_source_folder(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_folder = get_source_folder(materialize(spark.range(1)))
    with scratch_scope():
        tables = run_concurrently(spark, materialize, [spark.range(1), spark.range(2)])
        folders = [get_source_folder(table) for table in tables]
        assert all(folder.exists() for folder in folders)
    assert not any(folder.exists() for folder in folders)
    assert outer_folder.exists() and outer_folder.parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "scratch")
