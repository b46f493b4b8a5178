"""Whole builds: what they store, what they refuse, and that running them again is safe."""

from pathlib import Path

import pandas as pd
import pytest

from tallymart import folders, tables
from tallymart.errors import ContractViolation, IncompleteTable, MartError, MissingInput
from tallymart.plans import csv_layers, extracts, gold_checks, layers, marts
from tallymart.quality.mart_audits import CONTROL_COLUMNS
from tallymart.queries import builds, quality
from tallymart.queries.definitions import load_query_sql
from tallymart.sources import catalog
from tallymart.sources.warehouse import Warehouse, read_layer
from tests.builders import conformed, make_line, create_raw_df, create_silver_df
from tests.comparison import assert_same_rows, run_sql, run_concurrently

GOLD_NAMES = sorted(
    table.name
    for written in marts.TASKS.values()
    for table in written
    if table.layer == "gold"
)
BUILD_QUERIES = [
    builds.rebuild_gold_marts,
    builds.build_all_marts,
    builds.publish_gold_tables,
    quality.gold_quality_report,
    quality.nonfinite_audit,
    builds.build_selected_marts,
    builds.build_silver_tables,
    builds.build_gold_from_silver,
]


def compute_expected_tables(data_dir: str, names=GOLD_NAMES) -> dict[str, pd.DataFrame]:
    return {
        name: run_sql(load_query_sql(name), data_dir).df(date_as_object=True)
        for name in names
    }


def compute_control_total(table: pd.DataFrame) -> float | None:
    return next(
        (float(table[column].sum()) for column in CONTROL_COLUMNS if column in table),
        None,
    )


@pytest.fixture(scope="module")
def expected(awkward_dir):
    return compute_expected_tables(awkward_dir)


@pytest.fixture(scope="module")
def builds_run(spark, awkward_dir, tmp_path_factory):
    """Each build's warehouse and report. The full build finds a file that an earlier one left unfinished."""
    root = tmp_path_factory.mktemp("built")
    leftover = root / "build_all_marts" / "gold" / "country_kpis" / "part-00000.parquet"
    leftover.parent.mkdir(parents=True)
    leftover.write_bytes(b"PAR1 truncated for the test")

    def run(query):
        warehouse = Warehouse(spark, str(root / query.__name__))
        return warehouse, query(spark, awkward_dir, warehouse.root)

    return run_concurrently(run, BUILD_QUERIES)


@pytest.fixture
def built(builds_run):
    return builds_run[builds.build_all_marts].result()


def test_bad_input_fails_before_anything_is_written(spark, warehouse, tmp_path):
    with pytest.raises(MissingInput):
        marts.build_marts(spark, str(tmp_path / "nowhere"), warehouse.root)
    with pytest.raises(ContractViolation, match="stock_code"):
        marts.build_from_lines(
            create_raw_df(spark, [make_line()]).drop("stock_code"), warehouse
        )
    with pytest.raises(MartError, match="unknown tasks contry_tables"):
        marts.build_from_lines(
            create_raw_df(spark, [make_line()]), warehouse, ["contry_tables"]
        )
    assert not Path(warehouse.root).exists()


def test_a_write_that_fails_midway_keeps_the_old_table(spark, warehouse):
    table = tables.Table("gold", "numbers", {"id": tables.BIGINT})
    warehouse.write(table, spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        warehouse.write(
            table,
            spark.range(8).selectExpr("if(id = 7, raise_error('stopped'), id) AS id"),
        )
    assert_same_rows(warehouse.read(table), spark.range(3))
    assert [path.name for path in Path(warehouse.location("gold")).iterdir()] == [
        "numbers"
    ]
    assert_same_rows(
        warehouse.write(table, warehouse.read(table).where("id > 1")), [(2,)]
    )


def test_the_old_table_comes_back_if_the_new_one_cannot_be_moved_in(
    spark, warehouse, monkeypatch
):
    def refusing_drafts(spark, source, target, move=folders._move):
        if "_draft-" in source:
            raise MartError("refused")
        move(spark, source, target)

    table = tables.Table("gold", "numbers", {"id": tables.BIGINT})
    warehouse.write(table, spark.range(3))
    monkeypatch.setattr(folders, "_move", refusing_drafts)
    with pytest.raises(MartError, match="refused"):
        warehouse.write(table, spark.range(8))
    assert_same_rows(warehouse.read(table), spark.range(3))


def test_replaced_months_are_set_aside_and_not_deleted(spark, warehouse):
    columns = {"id": tables.BIGINT, "year_month": tables.STRING}
    table = tables.Table("gold", "sales", columns, partitioned_by=("year_month",))
    rows = spark.range(1, 4).selectExpr("id", "concat('2023-0', id) AS year_month")
    warehouse.write(table, rows)
    warehouse.replace_months(
        table,
        rows.where("id = 1").selectExpr("9L AS id", "year_month"),
        ["2023-01", "2023-02"],
    )
    assert_same_rows(warehouse.read(table), [(9, "2023-01"), (3, "2023-03")])
    (aside,) = Path(warehouse.location("gold", folders.BACKUP_DIR)).iterdir()
    assert_same_rows(
        spark.read.schema(table.schema).parquet(str(aside)), rows.where("id < 3")
    )


def test_unordered_lines_make_one_file_for_a_small_month(spark, warehouse):
    lines = create_raw_df(
        spark, [make_line(f"2023-0{1 + number % 3}-10") for number in range(60)]
    ).repartition(4)
    stored = layers.store_transactions(
        layers.store_bronze(lines, warehouse), warehouse, unordered=True
    )
    assert (stored.count(), len(stored.inputFiles())) == (60, 3)


def test_a_half_written_table_is_reported_or_refused(spark, warehouse):
    whole, broken = (
        tables.Table("gold", name, {"id": tables.BIGINT})
        for name in ("whole", "broken")
    )
    warehouse.write_all(dict.fromkeys([whole, broken], lambda: spark.range(3)))
    Path(warehouse.location("gold", "broken"), folders.SUCCESS_MARKER).unlink()
    Path(warehouse.location("gold", "barely_begun"), "_temporary").mkdir(parents=True)

    assert_same_rows(
        gold_checks.check_gold(warehouse)["incomplete_tables"],
        [("barely_begun",), ("broken",)],
    )
    with pytest.raises(IncompleteTable):
        warehouse.read(broken)
    with pytest.raises(IncompleteTable, match="broken"):
        catalog.publish(spark, warehouse.location("gold"), "never_made")


def test_gold_from_silver_uses_supplied_tables_and_changes_none(
    spark, warehouse, caplog
):
    warehouse.write(
        tables.TRANSACTIONS_BASE,
        create_silver_df(
            spark,
            [make_line(stock_code="ß1"), make_line(stock_code="Q"), make_line(None)],
        ),
    )
    folder = Path(warehouse.location("silver"))
    (folder / "dim_product.csv").write_text(
        "StockCode,description_mode\n ß1 ,Bowl\nSS1,Cup\nUNSOLD,Jug\n"
    )
    (folder / "customer_snapshot.csv").write_text(
        "CustomerID,recency_days,frequency,monetary\nX,1,1,13\n"
    )
    (folder / "customer_activity.csv").write_text(
        "CustomerID,YearMonth,net_sales\nX,2023-01,10\nX,2023-02,15\n"
    )
    before = {path: path.stat().st_mtime_ns for path in folder.rglob("*")}

    marts.build_from_silver(
        spark,
        str(folder),
        warehouse.location("gold"),
        ["product_tables", "customer_monthly_kpis"],
    )
    written = read_layer(spark, warehouse.location("gold"))
    assert_same_rows(
        written["product_kpis"].select("stock_code", "description_mode"),
        [("SS1", "Bowl"), ("Q", None)],
    )
    months = written["customer_monthly_kpis"].drop("period")
    assert_same_rows(
        months, [("X", "2023-01", 10.0, None), ("X", "2023-02", 15.0, 0.5)]
    )
    assert "absent columns orders, items_sold, gmv" in caplog.text
    assert {path: path.stat().st_mtime_ns for path in folder.rglob("*")} == before


def test_the_gold_check_needs_a_table_but_accepts_an_empty_one(spark, warehouse):
    with pytest.raises(MissingInput):
        gold_checks.check_gold(warehouse)
    warehouse.keep("gold", "homemade", spark.range(0))
    Path(warehouse.location("gold", "notes.txt")).write_text("not a table")
    assert_same_rows(
        gold_checks.check_gold(warehouse)["table_overview"],
        [("homemade", 0, 1, None, None, None)],
    )


def test_a_csv_extract_keeps_its_own_return_flag_and_quarantines_bad_rows(
    spark, warehouse, tmp_path
):
    extract = tmp_path / "branch.csv"
    extract.write_text(
        "InvoiceNo,StockCode,Quantity,InvoiceDate,UnitPrice,UnitCost,Sales,COGS,GrossProfit,IsReturn\n"
        "007,a,2,2023-01-05,5,3,9,6,3,False\n"
        "008,A ,1,2023-01-06,5,3,5,3,2,True\n"
        "009,A,two, ,5,3,5,3,2,False\n"
    )
    extracts.build_returns_marts(spark, str(extract), warehouse.root)
    assert len(folders.children(spark, warehouse.location("gold"))) == 4
    assert warehouse.read(tables.RETURNS_BY_PRODUCT).first()[:5] == ("A", 2, 9, 1, 5)
    assert_same_rows(
        warehouse.read(tables.RETURNS_INVOICES).select("invoice_no", "country"),
        [("008", "Unspecified")],
    )
    quarantined = spark.read.parquet(warehouse.location("quarantine", "extract_rows"))
    failed_checks = ["quantity:type", "invoice_date:not_null"]
    assert_same_rows(
        quarantined.select("quantity", "failed_checks"), [("two", failed_checks)]
    )


def test_an_extract_without_dates_is_refused(spark, warehouse):
    with pytest.raises(ContractViolation, match="invoice_date"):
        extracts.load_extract(
            conformed(spark, [make_line()]).drop("invoice_date"), warehouse
        )


def test_customer_marts_use_the_silver_files_only_if_both_exist(
    spark, warehouse, tmp_path
):
    snapshot = tmp_path / "snapshot.csv"
    monthly = tmp_path / "monthly.csv"
    snapshot.write_text(
        "CustomerID,recency_days,frequency,monetary\n 007,95.0,2,30\n,0,1,5\n"
    )
    shown = ["customer_id", "churn_risk", "gmv", "clv_12m_est"]

    recomputed = csv_layers.build_customer_marts_from_csv(
        str(snapshot), str(monthly), warehouse, conformed(spark, [make_line()])
    )
    assert_same_rows(recomputed.select(*shown), [("X", "Low", 10.0, 120.0)])

    monthly.write_text(
        "CustomerID,YearMonth,net_sales\n007,2023-01,10\n007,2023-02,20\n"
    )
    from_files = csv_layers.build_customer_marts_from_csv(
        str(snapshot), str(monthly), warehouse
    )
    assert_same_rows(
        from_files.select(*shown),
        [("007", "High", None, 180.0), (None, "Low", None, None)],
    )
    assert warehouse.read(tables.CUSTOMER_RETENTION_MONTHLY).count() == 2
