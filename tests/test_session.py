"""Tests for shared directory resolution and default session settings."""

from types import SimpleNamespace

import pytest

from ledgerloom import session


def test_output_dir_defaults_to_session_shared_dir(spark):
    shared_dir = session.get_shared_dir(spark)
    assert (
        spark.conf.get(session.CHECKPOINT_DIR_SETTING, shared_dir).rstrip("/")
        == shared_dir
    )
    assert shared_dir in session.resolve_output_dir(spark)


def test_output_dir_with_glob_characters_is_rejected_before_writing(spark):
    with pytest.raises(ValueError, match="as a pattern"):
        session.resolve_output_dir(spark, "warehouse[1]")


def test_cluster_session_does_not_fall_back_to_local_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(cluster_session)


def test_defaults_do_not_override_user_settings(spark, configure):
    configure({"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})
    assert (
        session.apply_defaults(spark).conf.get(
            "spark.sql.adaptive.forceOptimizeSkewedJoin"
        )
        == "false"
    )
