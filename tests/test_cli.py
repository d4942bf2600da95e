"""Test the command-line interface."""

import pytest

from buyodds import cli
from buyodds.plans.sampling import balance_labels
from tests.support import assert_tables_equal


def test_cli_passes_paths_and_options_to_job(spark, tiny_data, folder):
    cli.main(
        ["balance_labels", "--input", tiny_data, "--output", folder.root, "--seed", "5"]
    )
    assert_tables_equal(
        folder.read_table("result"), balance_labels(spark, tiny_data, seed=5)
    )
    assert folder.has("balanced_orders")
