import os
import shutil

import pyarrow.parquet as pq

from enumera.operators import cleaning
from enumera.operators.biometric import daily_biometric, with_strict_dates
from enumera.streaming import ingest


def shard(src, dest, parts):
    """Split one table into ``parts`` shards in delivery order."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    os.makedirs(dest, exist_ok=True)
    names = []
    for i in range(parts):
        name = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def test_ingest_resumes_without_loss_or_repeats(spark, small_dir, tmp_path):
    shards = shard(os.path.join(small_dir, "demographic_rows.parquet"), str(tmp_path / "all"), 4)
    arriving = tmp_path / "arriving"
    arriving.mkdir()
    out, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    for name in shards[:2]:
        shutil.copy(name, arriving)
    ingest.demographic_incremental_ingest(spark, str(arriving), out, ck, max_files=1)
    for name in shards[2:]:
        shutil.copy(name, arriving)
    got = ingest.demographic_incremental_ingest(spark, str(arriving), out, ck, max_files=1)
    want = cleaning.clean_demographic(spark.read.parquet(os.path.join(small_dir, "demographic_rows.parquet")))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_daily_totals_resume_without_double_counting(spark, small_dir, tmp_path):
    src = os.path.join(small_dir, "biometric_rows.parquet")
    shards = shard(src, str(tmp_path / "all"), 3)
    arriving = tmp_path / "arriving"
    arriving.mkdir()
    snaps, ck = str(tmp_path / "snaps"), str(tmp_path / "ck")
    shutil.copy(shards[0], arriving)
    ingest.biometric_daily_stream(spark, str(arriving), snaps, ck)
    for name in shards[1:]:
        shutil.copy(name, arriving)
    got = ingest.biometric_daily_stream(spark, str(arriving), snaps, ck)
    want = daily_biometric(with_strict_dates(spark.read.parquet(src)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_names_missing_columns(spark, tmp_path):
    path = tmp_path / "bad"
    spark.createDataFrame([(1, "x")], "row_id bigint, state string").write.parquet(str(path))
    try:
        ingest.demographic_incremental_ingest(spark, str(path), str(tmp_path / "o"), str(tmp_path / "c"))
    except ValueError as err:
        assert "district" in str(err)
    else:
        raise AssertionError("missing columns were not reported")


def test_streams_read_a_folder_of_part_files(spark, small_dir, tmp_path):
    from enumera.plans import streams
    for name in ("biometric_rows", "demographic_rows"):
        shard(os.path.join(small_dir, f"{name}.parquet"), str(tmp_path / f"{name}.parquet"), 3)
    out = str(tmp_path / "out")
    streams.biometric_daily_stream(spark, str(tmp_path), out)
    got = streams.biometric_daily_stream(spark, str(tmp_path), out)
    want = daily_biometric(with_strict_dates(spark.read.parquet(os.path.join(small_dir, "biometric_rows.parquet"))))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    clean = streams.demographic_incremental_ingest(spark, str(tmp_path))
    assert clean.count() == cleaning.clean_demographic(spark.read.parquet(os.path.join(small_dir, "demographic_rows.parquet"))).count()
