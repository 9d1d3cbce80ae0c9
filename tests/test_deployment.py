"""End-to-end tests for deployment refresh, serving and the CLI."""

import json

import numpy as np
import pandas as pd
import pytest

from kitchenwatch import cli
from kitchenwatch.jobs.updates import HistoryTable
from kitchenwatch.plans import outcomes
from kitchenwatch.sources.tables import table_path
from tests.support import make_record, collect_sorted_rows, table, update, write_tables


def test_report_command_writes_all_charts(spark, data_dir, tmp_path):
    inputs = [table_path(data_dir, name) for name in ("inspections", "boroughs")]
    cli.main(["report", *inputs, str(tmp_path)])
    charts = {
        *outcomes.CHARTS,
        "borough_map",
        "ratio_box_stats",
        "rarity_density",
        "class_sample",
    }
    assert {chart_dir.name for chart_dir in (tmp_path / "charts").iterdir()} == charts
    assert not any(
        spark.read.parquet(str(tmp_path / "charts" / name)).isEmpty() for name in charts
    )


def test_load_and_merge_commands_maintain_history_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, inspections=[make_record(1)], inspection_updates=[update(1, 2, 0)]
    )
    cli.main(["load", table_path(data_dir, "inspections"), data_dir])
    cli.main(["merge", table_path(data_dir, "inspection_updates"), data_dir])
    history_df = HistoryTable(spark, str(tmp_path / "history")).read()
    assert collect_sorted_rows(history_df, "row_id", "prev_row_id") == [
        (1, None),
        (2, 1),
    ]
