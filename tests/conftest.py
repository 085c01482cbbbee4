"""Shared fixtures: one local Spark session and builders of raw extract tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from labledger.session import build_session

BILLING_TEXT = (
    "account_number", "billed_date", "billing_provider_name", "billing_provider_npi_number",
    "client_account_number", "facility", "financial_class", "insurance_cob_sequence",
    "insurance_group_number", "insurance_name", "medical_record_number", "payer_name_primary",
    "payer_name_secondary", "place_of_service", "placement_date", "service_date_from",
    "service_date_thru", "subscriber_id", "notes",
)
BILLING_MONEY = (
    "current_balance", "initial_balance", "total_adjustments", "total_charges", "total_payments",
    "total_payments_by_insurance", "total_payments_by_patient",
)
BILLING_SCHEMA = ", ".join(
    ["source_file string", "row_no bigint"]
    + [f"{c} string" for c in BILLING_TEXT]
    + [f"{c} double" for c in BILLING_MONEY]
)
ACCOUNT_SCHEMA = ("source_file string, row_no bigint, practice_name string, account_number string, "
                  "sales_rep string, territory string")
COST_SCHEMA = ("source_file string, row_no bigint, label string, Northgate double, Riverbend double, "
               "Coastline double, Highland double, Sunvale double, Westbrook double, comments string")
COLLECTOR_SCHEMA = ("source_file string, row_no bigint, Territory string, Practice string, Collector string, "
                    "March double, April double, May double, June double")
ALIAS_SCHEMA = "alias_name string, canonical_name string"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    s = build_session("local[4]", app_name="labledger-tests", shuffle_partitions=8)
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def _f(x):
    return None if x is None else float(x)


def billing_row(key: str, placement: str | None, initial: float | None, charges: float | None,
                payments: float | None, source_file: str = "billing_202507_000.xlsx", row_no: int = 1,
                financial_class: str | None = "Commercial", account_number: str | None = None,
                service_from: str | None = "2025-01-01", service_thru: str | None = "2025-01-01",
                billed: str | None = "2025-07-01") -> dict:
    row = {c: None for c in BILLING_TEXT + BILLING_MONEY}
    row.update(
        source_file=source_file, row_no=row_no, client_account_number=key,
        account_number=account_number if account_number is not None else key,
        placement_date=placement, initial_balance=_f(initial), total_charges=_f(charges),
        total_payments=_f(payments), financial_class=financial_class,
        service_date_from=service_from, service_date_thru=service_thru, billed_date=billed,
    )
    return row


class RawTables:
    """Writes raw extract tables into a fresh folder, one Parquet dataset each."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.dir = tempfile.mkdtemp(prefix="labledger-test-")

    def write(self, name: str, rows: list, schema: str) -> None:
        cols = [f.split()[0] for f in schema.split(", ")]
        data = [tuple(r[c] for c in cols) if isinstance(r, dict) else tuple(r) for r in rows]
        self.spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(self.dir, f"{name}.parquet"))

    def billing(self, rows: list[dict]) -> None:
        self.write("billing_extract", rows, BILLING_SCHEMA)

    def accounts(self, rows: list[tuple]) -> None:
        self.write("account_extract", rows, ACCOUNT_SCHEMA)

    def costs(self, rows: list[tuple]) -> None:
        self.write("cost_sheet", rows, COST_SCHEMA)

    def collectors(self, rows: list[tuple]) -> None:
        self.write("collector_sheet", rows, COLLECTOR_SCHEMA)

    def aliases(self, rows: list[tuple]) -> None:
        self.write("practice_aliases", rows, ALIAS_SCHEMA)


@pytest.fixture()
def raw(spark) -> RawTables:
    return RawTables(spark)
