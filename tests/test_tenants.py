"""Tests for the tenant config file shared by full and incremental (bookmarked) runs."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from lastword.feeds import SUPPLIER
from lastword.plans.snapshots import current_snapshots_run
from lastword.sources.layout import SchemaMismatchError
from tests.compare import assert_rows_equal
from tests.tables import (
    compute_expected_snapshot,
    write_landing_file,
    generate_edge_case_rows,
    write_rows,
)

CONFIG = """
[supplier]
key = ["Product_ID"]
source_names = { leadtime = "Lead_Days" }
published_names = { leadtime = "Lead Days", product_id = "supplier_code", supplier_code = "No." }
"""
SUPPLIER_KEYED_BY_PRODUCT = replace(SUPPLIER, key=("product_id",))


@pytest.fixture
def config(tmp_path):
    (tmp_path / "tenant.toml").write_text(CONFIG)
    return str(tmp_path / "tenant.toml")


@pytest.mark.parametrize("job", [current_snapshots_run])
def test_run_applies_tenant_keys_and_column_mappings(
    spark, landing, output, config, job
):
    rows = generate_edge_case_rows(SUPPLIER, 80)
    write_landing_file(landing, SUPPLIER, "only", rows)
    with pytest.raises(SchemaMismatchError, match="lacks the column lead_days"):
        job(spark, landing, output, [SUPPLIER], config=config)

    tenant_schema = StructType.fromDDL(
        SUPPLIER.schema.toDDL().replace("leadtime", "LEAD_DAYS")
    )
    tenant_rows = [row.values() for row in rows]
    write_rows(
        Path(landing, SUPPLIER.table, "only", "rows.parquet"),
        tenant_schema,
        tenant_rows,
    )
    report_df = job(spark, landing, output, [SUPPLIER], config=config)
    snapshot_df = spark.read.parquet(output.snapshot(SUPPLIER))
    assert snapshot_df.columns == ["supplier_code", "No.", "supplier_name", "Lead Days"]
    assert_rows_equal(
        snapshot_df, compute_expected_snapshot(rows, SUPPLIER_KEYED_BY_PRODUCT)
    )
    assert report_df.first().rows_published == snapshot_df.count()
