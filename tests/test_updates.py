"""Test that incremental table updates handle reruns, out-of-order input and job failures."""

from pathlib import Path

import pytest

from tallymart.errors import MartError
from tallymart.operators import cleaning, countries
from tallymart.plans import country_refresh
from tallymart.plans.corrections import RawLineStore
from tallymart.sources.warehouse import Warehouse
from tests.builders import (
    CORRECTIONS_SCHEMA,
    make_correction,
    get_parquet_mtimes,
    create_dataframe,
    make_line,
    create_raw_df,
    make_line_with_amount,
)
from tests.comparison import assert_same_rows

KEY_AMOUNT_SCHEMA = "key string, amount bigint"


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def test_initial_load_is_idempotent_and_rejects_different_data(spark, warehouse):
    store = RawLineStore(warehouse)
    store.load(create_raw_df(spark, [make_line(None), make_line_with_amount(2)]))
    store.apply(
        create_dataframe(
            spark,
            CORRECTIONS_SCHEMA,
            [make_correction(1, 1, "2023-03-01", make_line_with_amount(9))],
        )
    )
    store.load(create_raw_df(spark, [make_line(None), make_line_with_amount(2)]))
    with pytest.raises(MartError, match="other lines"):
        store.load(create_raw_df(spark, [make_line(None), make_line_with_amount(3)]))
    assert_same_rows(
        store.read().select("line_seq", "unit_price"), [(1, 9.0), (2, 2.0)]
    )


def test_apply_handles_out_of_order_and_duplicate_corrections(spark, warehouse):
    store = RawLineStore(warehouse)
    store.load(
        create_raw_df(
            spark,
            [
                make_line_with_amount(1),
                make_line_with_amount(2),
                make_line_with_amount(3),
            ],
        )
    )
    first_batch = [
        make_correction(5, 1, "2023-03-01", None),
        make_correction(7, 2, "2023-03-01", make_line_with_amount(27)),
        make_correction(8, 9, "2023-03-01", make_line_with_amount(98)),
        make_correction(9, 10, "2023-03-01", None),
    ]
    late_batch = [
        make_correction(11, 1, "2023-02-01", make_line_with_amount(11)),
        make_correction(6, 2, "2023-03-01", make_line_with_amount(26)),
        make_correction(12, 10, "2023-02-01", make_line_with_amount(12)),
        make_correction(13, 9, "2023-04-01", make_line_with_amount(93)),
    ]
    for batch in (first_batch * 2, late_batch, first_batch):
        store.apply(create_dataframe(spark, CORRECTIONS_SCHEMA, batch))
    assert_same_rows(
        store.read().select("line_seq", "unit_price", "origin", "correction_id"),
        [
            (2, 27.0, "updated", 7),
            (3, 3.0, "original", None),
            (9, 93.0, "inserted", 13),
        ],
    )


def test_refresh_overwrites_only_affected_partitions_after_job_failure(
    spark, warehouse, monkeypatch
):
    lines = [
        make_line_with_amount(10 * month, f"2023-0{month}-05") for month in range(1, 6)
    ]
    country_refresh.run_initial_load(create_raw_df(spark, lines), warehouse)
    table_path = Path(
        warehouse.location(
            country_refresh.KPIS_TABLE.layer, country_refresh.KPIS_TABLE.name
        )
    )
    unaffected_mtimes = {
        month: get_parquet_mtimes(table_path / f"year_month=2023-0{month}")
        for month in (1, 4, 5)
    }
    february_delete_df = create_dataframe(
        spark, CORRECTIONS_SCHEMA, [make_correction(1, 2, "2023-09-01", None)]
    )

    def fail_on_kpis_write(
        self, table, rows, months, original_replace=Warehouse.replace_months
    ):
        if table is country_refresh.KPIS_TABLE:
            raise SimulatedJobFailure
        original_replace(self, table, rows, months)

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Warehouse, "replace_months", fail_on_kpis_write)
        country_refresh.refresh(february_delete_df, warehouse)

    assert country_refresh.refresh(february_delete_df, warehouse) == [
        "2023-02",
        "2023-03",
    ]
    expected_df = countries.compute_country_monthly_kpis(
        cleaning.clean_lines(RawLineStore(warehouse).read())
    )
    assert_same_rows(warehouse.read(country_refresh.KPIS_TABLE), expected_df)
    for month, mtimes in unaffected_mtimes.items():
        assert (
            mtimes
            and get_parquet_mtimes(table_path / f"year_month=2023-0{month}") == mtimes
        )

    mtimes_before_rerun = get_parquet_mtimes(warehouse.root)
    assert country_refresh.refresh(february_delete_df, warehouse) == []
    assert get_parquet_mtimes(warehouse.root) == mtimes_before_rerun
