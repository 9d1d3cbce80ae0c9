"""Tests for merging update batches into the record and history tables."""

from kitchenwatch.jobs.updates import HistoryTable, RecordTable
from tests.support import make_record, collect_sorted_rows, table, update

STORED_RECORDS = [
    make_record(1, "2022-01-01"),
    make_record(2, "2022-02-01"),
    make_record(3, "2022-03-01"),
    make_record(4, "2022-04-01", camis="200"),
    make_record(5, "2022-05-01", camis="300"),
]


def test_merge_is_idempotent_and_handles_out_of_order_batches(spark, tmp_path):
    unmatched_delete = update(32, 8, 1, withdrawn=True)
    newer_batch = [
        update(20, 1, 5, withdrawn=True),
        update(21, 2, 5, dba=None),
        update(22, 9, None),
    ]
    older_batch = [
        update(30, 1, 4),
        update(19, 2, 5),
        update(31, 3, None),
        unmatched_delete,
    ]
    record_table = RecordTable(spark, str(tmp_path))
    record_table.load(table(spark, "inspections", STORED_RECORDS))
    for batch in (newer_batch, older_batch, newer_batch):
        record_table.merge(table(spark, "inspection_updates", batch))
    assert collect_sorted_rows(record_table.read(), "row_id", "update_id", "dba") == [
        (2, 21, None),
        (3, 31, "ALPHA"),
        (4, None, "ALPHA"),
        (5, None, "ALPHA"),
        (9, 22, "ALPHA"),
    ]


def test_history_is_recomputed_only_for_affected_establishments(spark, tmp_path):
    record_table = RecordTable(spark, str(tmp_path / "records"))
    history_table = HistoryTable(spark, str(tmp_path / "history"))
    record_table.load(table(spark, "inspections", STORED_RECORDS))
    history_table.rebuild(record_table.read())
    batch = [update(1, 1, 0, camis="200"), update(2, 2, 0, inspection_date="pending")]
    updates_df = table(spark, "inspection_updates", batch)
    record_table.merge(updates_df)

    for _ in range(2):
        history_table.catch_up(record_table.read(only=updates_df), updates_df)
        assert collect_sorted_rows(
            history_table.read(), "row_id", "camis", "prior_records", "prev_row_id"
        ) == [
            (1, "200", 0, None),
            (3, "100", 0, None),
            (4, "200", 1, 1),
            (5, "300", 0, None),
        ]
    rewritten_df = spark.read.parquet(
        *map(str, (tmp_path / "history").glob("*-changes-*/*=*"))
    )
    assert rewritten_df.where("camis = '300'").isEmpty()

    final_updates_df = table(
        spark, "inspection_updates", [update(3, 5, 1, withdrawn=True), update(4, 1, 1)]
    )
    record_table.merge(final_updates_df)
    history_table.catch_up(record_table.read(only=final_updates_df), final_updates_df)
    expected = [(1, "100", None), (3, "100", 1), (4, "200", None)]
    assert (
        collect_sorted_rows(history_table.read(), "row_id", "camis", "prev_row_id")
        == expected
    )
