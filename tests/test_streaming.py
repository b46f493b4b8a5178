"""Test streaming jobs with late-arriving data, restarts and replayed batches."""

import math
from datetime import date, datetime
from pathlib import Path

import pytest

from tallymart.errors import MartError
from tallymart.streaming.backfill import backfill
from tallymart.streaming.ingest import TransactionsIngest
from tallymart.streaming.kpis import DailyCountrySales
from tallymart.streaming.return_checks import ReturnChecks
from tests.builders import conformed, make_line, create_raw_df, write_lines
from tests.comparison import assert_same_rows


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def deliver(inbox):
    """Return a function that writes lines to a new inbox file, with line_seq starting at 100, then 200, and so on."""

    def write_batch(lines):
        start_seq = 100 * (len(list(inbox.glob("*"))) + 1)
        write_lines(inbox / f"{start_seq}.parquet", lines, start_seq)

    return write_batch


def test_return_checks_read_only_partitions_in_lookback_window(
    inbox, warehouse, deliver
):
    job = ReturnChecks(inbox, warehouse)
    deliver(
        [
            make_line("2022-01-10"),
            make_line("2022-01-11", quantity=-1.0),
            make_line("2023-03-10"),
        ]
    )
    job.run()
    old_files = {
        path: path.read_bytes()
        for path in Path(job.location()).rglob("year_month=2022-01/*.parquet")
    }
    assert len(old_files) == 2
    for path in old_files:
        path.write_bytes(b"made unreadable for the test")

    deliver([make_line("2023-05-01"), make_line("2023-05-02", quantity=-2.0)])
    job.run()
    for path, content in old_files.items():
        path.write_bytes(content)
    assert_same_rows(
        job.result().select("return_seq", "purchase_lines"), [(101, 1), (201, 2)]
    )


def test_late_lines_are_reported_separately_and_persisted(
    spark, inbox, warehouse, deliver
):
    deliver(
        [
            make_line(received_at=datetime.fromisoformat(timestamp))
            for timestamp in ("2023-01-01", "2023-01-12 23:59", "2023-01-13")
        ]
    )
    job = DailyCountrySales(inbox, warehouse)
    job.run()
    assert_same_rows(
        job.result(), [(date(2023, 1, 10), "Norland", 2, 20.0, 0.0, 20.0, 1, 10.0)]
    )
    assert_same_rows(
        spark.read.parquet(job.location("late_lines")).select("line_seq"), [(102,)]
    )


def test_backfill_writes_conformed_lines_once_and_rejects_rerun(
    spark, inbox, warehouse
):
    lines = [
        make_line(),
        make_line(),
        make_line("2023-05-01"),
        make_line(quantity=0.0),
        make_line(None),
    ]
    job = TransactionsIngest(inbox, warehouse)
    backfill(job, create_raw_df(spark, lines), deliveries=2)
    expected_df = conformed(spark, lines)
    assert_same_rows(job.conformed().select(*expected_df.columns), expected_df)
    with pytest.raises(MartError, match="twice"):
        backfill(job, create_raw_df(spark, lines))
