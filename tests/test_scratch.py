"""Test that scratch data is stored in the shared directory and each scope cleans up only the tables it created."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from starmart.concurrency import map_concurrently
from starmart.scratch import materialize, get_shared_folder, short_lived_scratch
from starmart.session import default_settings


def get_input_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        scratch_dirs = [
            get_input_dir(df)
            for df in map_concurrently(spark, [outer_df, outer_df], materialize)
        ]
        assert all(
            path.is_relative_to(urlparse(get_shared_folder(spark)).path)
            for path in scratch_dirs
        )
    assert not any(path.exists() for path in scratch_dirs)
    assert outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )


def test_default_settings_preserve_session_config_and_are_unset_on_exit(
    spark, configure
):
    configured_key = "spark.sql.files.maxPartitionNum"
    unset_key = "spark.sql.files.minPartitionNum"
    configure(configured_key, 5)
    with default_settings(spark, {configured_key: "9", unset_key: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("5", "3")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "5",
        None,
    )
