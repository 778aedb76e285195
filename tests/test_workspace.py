"""Output folders come from the session's checkpoint folder."""

from skewstar import workspace


def test_new_folders_are_fresh_and_under_the_checkpoint_folder(spark):
    root = workspace.checkpoint_root(spark)
    a = workspace.new_folder(spark, "job")
    b = workspace.new_folder(spark, "job")
    assert a != b
    assert a.startswith(root) and b.startswith(root)
    assert spark.sparkContext.getCheckpointDir()
    assert not workspace.path_exists(spark, a)
    spark.range(1).write.parquet(a)
    assert workspace.path_exists(spark, a)
