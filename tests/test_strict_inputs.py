"""Inputs that must fail or count rather than pass unseen."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.operators.windows import running_total
from orderlake.sources.csv import read_csv_export


def test_short_line_fails_reads_of_any_columns(spark, tmp_path):
    # A made-up export whose second line lacks fields.
    columns = "seller_id,seller_zip_code_prefix,seller_city,seller_state"
    (tmp_path / "sellers.csv").write_text(f"{columns}\na,01234,town,SP\nb,01234\n")
    rows = read_csv_export(spark, str(tmp_path / "sellers.csv"), "sellers")
    for read in (rows, rows.select("seller_id"), rows.agg(F.count("*"))):
        with pytest.raises(Exception, match="(?i)malformed"):
            read.collect()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_total_too_large_for_its_type_fails_in_every_session(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = spark.createDataFrame(
            [("a", i, Decimal("60000000.00")) for i in range(2)], "k string, at int, paid decimal(10,2)"
        )
        total = running_total(rows, "k", "at", "paid", "total", F.col("at"))
        with pytest.raises(Exception, match="too large|out of range|NUMERIC_VALUE"):
            total.collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
