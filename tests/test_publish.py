"""Published files and the full report refresh."""

from __future__ import annotations

import csv

from riskatlas.plans import children, publish
from tests.compare import assert_same_rows, duck


def test_published_files(spark, sf001, tmp_path):
    out = str(tmp_path / "pub")
    back = publish.publish_estimate_files(spark, sf001, out_dir=out)
    assert_same_rows(back, duck(sf001, publish.PUBLISH_ESTIMATE_FILES_SQL))
    with open(f"{out}/area_estimates.csv", encoding="utf-8", newline="") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["area_code", "rate", "rate_sd", "n", "region_id", "rate_lower",
                       "rate_upper", "risk_class", "expected_cases"]
    rates = [float(r[1]) for r in rows[1:]]
    assert rates == sorted(rates, reverse=True)
    assert all(len(r[0]) == 8 for r in rows[1:])
    assert any(r[0].startswith("0") for r in rows[1:])
    with open(f"{out}/sex_rates.csv", encoding="utf-8", newline="") as fh:
        sex = list(csv.reader(fh))
    assert sex[0] == ["area_code", "region_id", "rate_male", "rate_female", "gap"]
    assert len(sex) - 1 == len(rows) - 1
    # Publishing again replaces the files in place.
    publish.publish_estimate_files(spark, sf001, out_dir=out)
    with open(f"{out}/area_estimates.csv", encoding="utf-8", newline="") as fh:
        assert list(csv.reader(fh)) == rows


def test_delimited_reader_keeps_codes_and_checks_headers(spark, tmp_path):
    from riskatlas.sources.delimited import read_delimited_table
    # Made-up rows for the test; columns in a different order than declared.
    path = tmp_path / "sex_rates.csv"
    path.write_text("region_id,area_code,rate_male,rate_female,gap\r\n"
                    "3,0101,0.1,0.2,-0.1\r\n"
                    "4,12345,,0.3,\r\n", encoding="utf-8")
    rows = sorted(tuple(r) for r in read_delimited_table(spark, str(path), "sex_rates")
                  .collect())
    assert rows == [("0101", 3, 0.1, 0.2, -0.1), ("12345", 4, None, 0.3, None)]


def test_published_file_reads_back_as_delimited_table(spark, odd, tmp_path):
    from riskatlas.sources.delimited import read_delimited_table
    out = str(tmp_path / "pub")
    lined = publish.publish_estimate_files(spark, odd, out_dir=out)
    back = read_delimited_table(spark, f"{out}/area_estimates.csv", "area_estimates")
    assert sorted(tuple(r) for r in back.collect()) == sorted(
        tuple(r)[1:] for r in lined.collect())


def test_delimited_reader_rejects_bad_values(spark, tmp_path):
    import pytest
    from riskatlas.sources.delimited import read_delimited_table
    # Made-up rows for the test: a region id that is not a number.
    path = tmp_path / "bad.csv"
    path.write_text("area_code,region_id,rate_male,rate_female,gap\nx1,north,0.1,0.2,0\n",
                    encoding="utf-8")
    with pytest.raises(Exception):
        read_delimited_table(spark, str(path), "sex_rates").collect()
