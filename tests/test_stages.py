"""Stored stages follow their input files."""

import shutil

from areaframe import stages
from areaframe.plans import home_values


def test_a_changed_input_table_gives_a_new_result(spark, small_dir, tmp_path):
    tables = tmp_path / "tables"
    tables.mkdir()
    shutil.copy(f"{small_dir}/block_values.parquet", tables)
    before = home_values.tract_home_values(spark, str(tables)).count()
    few = spark.read.parquet(f"{small_dir}/block_values.parquet").where("p50_avm_202312 > 0").limit(4)
    few.write.mode("overwrite").parquet(str(tables / "new"))
    (tables / "block_values.parquet").unlink()
    (tables / "new").rename(tables / "block_values.parquet")
    assert home_values.tract_home_values(spark, str(tables)).count() <= 4 < before


def test_small_files_read_back_whole(spark, scratch):
    stages.write_text(spark, f"{scratch}/note", "naïve\n42")
    assert stages.read_text(spark, f"{scratch}/note") == "naïve\n42"
    assert stages.read_text(spark, f"{scratch}/none") is None
    assert stages.list_names(spark, f"{scratch}/none") == []


def test_a_new_run_takes_up_stored_stages(spark, scratch):
    built = []

    def build():
        built.append(1)
        return spark.range(3)

    stages.write_text(spark, f"{scratch}/input", "a table")
    with stages.resumable():
        for _ in range(2):
            assert stages.stage(spark, scratch, "numbers", build).count() == 3
            stages.forget_stages()
    assert len(built) == 1
