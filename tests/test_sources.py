import os

import pytest

from enumera.plans.jobs import biometric_shard_load, normalize_geography_job


def test_geography_job_refuses_to_overwrite_its_input(spark, small_dir):
    with pytest.raises(ValueError):
        normalize_geography_job(spark, small_dir, os.path.join(small_dir, "biometric_rows.parquet"))


def test_csv_to_parquet_types_counts(spark, tmp_path):
    from enumera.plans.jobs import csv_to_parquet
    raw = tmp_path / "enrol.csv"
    raw.write_text("row_id,source_file,date,state,district,pincode,age_0_5,age_5_17,age_18_greater\n"
                   "1,e.csv,02-09-2025,S,D,411001,1,2,3\n2,e.csv,2025-09-03,S,D,411001,4,5,6\n")
    out = csv_to_parquet(spark, str(raw), str(tmp_path / "typed"))
    assert dict(out.dtypes)["age_0_5"] == "int" and dict(out.dtypes)["date"] == "date"
    assert sorted(r.age_18_greater for r in out.collect()) == [3, 6]
    bad = tmp_path / "bad.csv"
    bad.write_text("row_id,source_file,date,state,district,pincode,age_0_5,age_5_17,age_18_greater\n"
                   "1,e.csv,02-09-2025,S,D,411001,,2,3\n")
    with pytest.raises(Exception):
        csv_to_parquet(spark, str(bad), str(tmp_path / "typed_bad"))


def test_writing_jobs_leave_tables_behind(spark, small_dir, tmp_path):
    from enumera.plans.jobs import enrolment_to_typed_job, merge_district_duplicates_job
    typed = enrolment_to_typed_job(spark, small_dir, str(tmp_path / "typed"))
    assert spark.read.parquet(str(tmp_path / "typed")).count() == typed.count() > 0
    merged = merge_district_duplicates_job(spark, small_dir, str(tmp_path / "merged"))
    census = spark.read.parquet(str(tmp_path / "merged-census")).first()
    districts = sorted({r.district for r in merged.select("district").distinct().collect() if r.district is not None})
    assert census["districts"] == districts and census["district_count"] == len(districts)


def test_a_damaged_part_of_the_table_is_skipped_in_a_plan_of_constant_size(spark, small_dir, tmp_path, caplog):
    rows = spark.read.parquet(os.path.join(small_dir, "biometric_rows.parquet"))
    sizes = []
    for parts in (3, 12):
        folder = tmp_path / str(parts) / "biometric_rows.parquet"
        rows.repartition(parts, "row_id").write.parquet(str(folder))
        hurt = sorted(folder.glob("part-*"))[1]
        lost = {r.row_id for r in spark.read.parquet(str(hurt)).select("row_id").collect()}
        hurt.write_bytes(hurt.read_bytes()[:-200])  # deliberately corrupted for the test: the footer is cut off
        (folder / f".{hurt.name}.crc").unlink()
        caplog.clear()
        load = biometric_shard_load(spark, str(tmp_path / str(parts)))
        assert hurt.name in caplog.text and caplog.text.count("skipped shard") == 1
        assert {r.row_id for r in load.select("row_id").collect()} == {r.row_id for r in rows.select("row_id").collect()} - lost
        sizes.append(str(load._jdf.queryExecution().optimizedPlan()).count("\n"))
    assert sizes[0] == sizes[1]
