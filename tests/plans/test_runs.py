import csv
import json
import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from lendrank.errors import MissingDataError
from lendrank.plans import console
from lendrank.plans.workspace import Workspace

pytestmark = pytest.mark.slow


@pytest.fixture
def work(spark, tiny_dir, tmp_path):
    input_dir = shutil.copytree(
        tiny_dir, tmp_path / "inputs", copy_function=shutil.copyfile
    )
    return Workspace(spark, str(input_dir), str(tmp_path / "outputs"))


def get_output_mtimes(workspace):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(workspace.output_dir).rglob("*")
        if path.is_file()
    }


@pytest.mark.parametrize(
    "view", [console.portfolio_overview, console.lead_briefs, console.request_answers]
)
def test_console_views_raise_without_published_leads(work, view):
    with pytest.raises(MissingDataError, match="ranked_leads"):
        view(work)
