"""Stateful jobs must produce the same table regardless of input batching, order or failures."""

import itertools
from datetime import datetime
from pathlib import Path

import pytest

from lendgauge.functions.reshape import create_literal_df
from lendgauge.operators.history import status_as_of
from lendgauge.plans import modeling, servicing
from lendgauge.plans.batches import arrival_batches
from lendgauge.schema import LOAN_COLUMNS
from lendgauge.sources import incremental
from lendgauge.sources.incremental import BatchLog, DeduplicatedLog, UpsertTable
from lendgauge.sources.output import Output
from lendgauge.sources.versions import SUCCESS_MARKER_OPTIONS
from lendgauge.streaming import applications, loans
from lendgauge.streaming.runner import TriggerConfig
from tests.comparing import assert_same_rows, collect_by_key, rows
from tests.interrupting import crash_on_write
from tests.tables import (
    make_clean_loans_df,
    make_df,
    make_loan,
    generate_dirty_tables,
    update,
    write_tables,
)

SCHEMA = "k bigint, v string"


def make_key_value_df(spark, **values):
    return create_literal_df(
        spark, ({"k": k, "v": v} for v, k in values.items()), SCHEMA
    )


def content(table):
    return {row.v: row.k for row in table.read().collect()}


def test_applications_are_scored_exactly_once_with_initial_model(
    spark, tmp_path, monkeypatch
):
    tables = generate_dirty_tables(seed=11, loans=400)
    data_dir = tmp_path / "data"
    application_rows = tables["loan_applications"]

    def run():
        return applications.stream_score_applications(
            spark, data_dir, tmp_path / "out", TriggerConfig(1)
        )

    write_tables(
        data_dir, loans=tables["loans"], loan_applications=application_rows[:200]
    )
    run()
    write_tables(data_dir, files=2, loan_applications=application_rows[100:])
    expected = collect_by_key(
        modeling.score_applications(spark, data_dir), "application_id"
    )
    write_tables(data_dir, loans=[make_loan(loan_status="Charged Off")] * 300)
    crash_on_write(monkeypatch, run, "application_scores", after_writing=True)

    scores = collect_by_key(run(), "application_id")
    assert scores.keys() == {row["application_id"] for row in application_rows}
    for application_id, score in scores.items():
        assert score.probability == pytest.approx(
            expected[application_id].probability, abs=1e-3
        )


def test_quality_gate_routes_each_loan_to_accepted_or_rejected(spark, tmp_path):
    raw_loans = [
        make_loan(1, term=" 36 months"),
        make_loan(2, loan_status="Late ", dti=18.5, issue_date="soon"),
    ]
    loans.stream_quality_gate(
        spark, write_tables(tmp_path / "data", loans=raw_loans), tmp_path / "out"
    )
    (accepted,) = spark.read.parquet(str(tmp_path / "out" / "gate_accepted")).collect()
    (rejected,) = spark.read.parquet(str(tmp_path / "out" / "gate_rejected")).collect()
    assert (accepted.id, accepted.term) == (1, "36 months")
    assert rejected.issue_date == "soon"
    assert rejected.reasons == "incomplete,unknown_status,wrong_unit"


@pytest.mark.parametrize("compact", [False, True])
def test_merge_applies_partial_updates_and_quarantines_orphans(
    spark, tmp_path, compact
):
    updates = [
        update(1, 1, "2021-06-01", loan_status=" Charged Off"),
        update(2, 1, "2021-05-01", "2021-09-01", loan_status="Current", grade="D"),
        *[update(3, 99, "2021-07-01", total_payment=5)] * 2,
    ]
    data_dir = write_tables(
        tmp_path / "data", loans=[make_loan(1), make_loan(2)], loan_updates=updates
    )
    servicing.merge_loan_updates(spark, data_dir, tmp_path / "out", compact=compact)

    if compact:
        latest_snapshot_dir = max(
            (tmp_path / "out" / "serviced_book" / "full").iterdir()
        )
        actual_df = spark.read.parquet(str(latest_snapshot_dir))
    else:
        actual_df = servicing.serviced_book(Output(spark, tmp_path / "out")).read()
    expected_df = make_clean_loans_df(
        spark, [make_loan(1, loan_status="Charged Off", grade="D"), make_loan(2)]
    )
    assert_same_rows(
        rows(actual_df.select(*LOAN_COLUMNS)), rows(expected_df.select(*LOAN_COLUMNS))
    )
    orphans_df = spark.read.parquet(str(tmp_path / "out" / "orphan_updates"))
    assert list(collect_by_key(orphans_df, "update_id")) == [3]


def test_late_update_rewrites_history_only_for_affected_loan(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    initial_updates = [
        update(loan_id, loan_id, "2021-01-01", loan_status="Current")
        for loan_id in (1, 2)
    ]
    write_tables(
        data_dir,
        loan_updates=[
            *initial_updates,
            update(3, 1, "2021-03-01", loan_status="Current"),
        ],
    )
    assert servicing.loan_status_history(spark, data_dir, output_dir).count() == 2
    write_tables(
        data_dir,
        loan_updates=[update(4, 1, "2021-02-01", "2021-08-01", loan_status="Late")],
    )
    history_df = servicing.loan_status_history(spark, data_dir, output_dir)

    february_status = collect_by_key(
        status_as_of(history_df, datetime(2021, 2, 1)), "loan_id"
    )
    assert (february_status[1].loan_status, february_status[1].valid_to) == (
        "Late",
        datetime(2021, 3, 1),
    )
    assert february_status[2].is_current
    changes_df = spark.read.parquet(str(output_dir / "status_history" / "changes"))
    assert [row.loan_id for row in changes_df.collect()] == [1, 1, 1]


def test_batch_log_ignores_uncommitted_and_replayed_batches(spark, tmp_path):
    no_marker_writer = make_key_value_df(spark, lost=0).write.options(
        **dict.fromkeys(SUCCESS_MARKER_OPTIONS, False)
    )
    no_marker_writer.parquet(str(tmp_path / "batch=0" / "attempt=cut"))
    assert content(BatchLog(spark, str(tmp_path), SCHEMA)) == {}
    with pytest.raises(FileNotFoundError):
        BatchLog(spark, str(tmp_path))
    BatchLog(spark, str(tmp_path), SCHEMA).append(0, make_key_value_df(spark, kept=1))
    reopened_log = BatchLog(spark, str(tmp_path), SCHEMA)
    reopened_log.append(0, make_key_value_df(spark, replayed=2))
    assert (
        content(reopened_log) == content(BatchLog(spark, str(tmp_path))) == {"kept": 1}
    )


@pytest.mark.parametrize("unique", [True, False])
def test_compaction_preserves_rows_and_retains_obsolete_folders(
    spark, tmp_path, monkeypatch, unique
):
    monkeypatch.setattr(incremental, "COMPACT_AFTER_BATCHES", 2)
    batches = [{"a": 1, "b": 2}, {"c": 2, "d": 3}, {"e": 3}, {"f": 1}]
    for batch_id, values in enumerate(batches):
        table = UpsertTable(spark, str(tmp_path), SCHEMA, "k", unique)
        table.upsert(batch_id, make_key_value_df(spark, **values))
    table.upsert(1, make_key_value_df(spark, stale=2))
    assert content(table) == {"f": 1, "c": 2, "e": 3}
    obsolete_folders = table.obsolete_folders()
    assert len(obsolete_folders) == 3
    assert all(
        Path(folder.removeprefix("file:")).is_dir() for folder in obsolete_folders
    )


def test_deduplicates_old_keys_without_scanning_every_batch(spark, tmp_path):
    dirs_scanned = []
    for batch_id in range(40):
        log = DeduplicatedLog(spark, str(tmp_path / "log"), SCHEMA, "k")
        duplicates = {"oldest": 0, "older": batch_id // 2 << 20} if batch_id else {}
        new_df = log.unseen(
            make_key_value_df(
                spark, **{f"new {batch_id}": batch_id << 20}, **duplicates
            )
        )
        dirs_scanned.append(len({Path(file).parent for file in new_df.inputFiles()}))
        log.append(batch_id, new_df)
    assert content(log) == {f"new {batch_id}": batch_id << 20 for batch_id in range(40)}
    assert (
        dirs_scanned[32:] == dirs_scanned[16:24] == dirs_scanned[8:16]
        and max(dirs_scanned) == 9
    )
    assert len(log.obsolete_folders()) == 3


def test_arrival_batches_are_ordered_and_complete(spark):
    days = [1, 1, 1, 1, 1, 2, 3, 4, 5]
    updates = [
        update(update_id, 1, f"2021-01-0{day}") for update_id, day in enumerate(days)
    ]
    updates_df = make_df(spark, "loan_updates", updates)
    batches = [
        sorted(row.received_at.day for row in updates_df.filter(batch_filter).collect())
        for batch_filter in arrival_batches(updates_df, count=5)
    ]
    assert len(batches) > 1
    assert all(batches)
    assert list(itertools.chain(*batches)) == days
