"""Test the CLI commands, from the settings file to stored tables."""

import tomllib
from pathlib import Path
from unittest import mock

import pytest
from tideline import cli
from tideline.session import get_shared_dir
from tideline.spec import LoadMode, database_specs, entity_specs


def test_example_settings_produce_valid_manifest(spark):
    settings = tomllib.loads((Path(__file__).parents[1] / "example.toml").read_text())
    manifest = cli.Deployment(spark, settings).manifest
    assert database_specs(manifest)[-1].mode is LoadMode.INSERT_ONLY
    assert [spec.name for spec in entity_specs(manifest, LoadMode.INSERT_ONLY)] == [
        "Invoices"
    ]


def test_cluster_requires_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
