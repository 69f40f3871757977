"""Work folders live under the session's shared checkpoint folder."""

from __future__ import annotations

from tally.session import path_exists, shared_dir, unique_name, work_dir


def test_work_dirs_are_new_folders_under_the_checkpoint_folder(spark):
    base = shared_dir(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(base + "/job-") and b.startswith(base + "/job-")
    assert not path_exists(spark, a)
    spark.range(1).write.parquet(a)
    assert path_exists(spark, a)


def test_unique_table_names(spark):
    assert unique_name("t") != unique_name("t")
    assert unique_name("t").startswith("t_")
