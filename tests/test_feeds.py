"""Header CSV feeds: large files are split between tasks unless a value spans lines."""

from carelake.session import run_folder
from carelake.sources.feeds import read_feed_text


def test_one_large_file_is_read_by_several_tasks(spark):
    out = run_folder(spark, "test_feeds")
    rows = spark.range(5000).selectExpr("string(id) AS id", """'said "so", twice' AS note""")
    rows.coalesce(1).write.option("header", True).option("escape", '"').csv(f"{out}/plain")
    broken = spark.createDataFrame([("5000", "first line\nsecond \"line\"")], "id string, note string")
    rows.union(broken).coalesce(1).write.option("header", True).option("escape", '"').csv(f"{out}/broken")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        plain, spanning = read_feed_text(spark, f"{out}/plain"), read_feed_text(spark, f"{out}/broken")
        assert plain.rdd.getNumPartitions() > 1 and spanning.rdd.getNumPartitions() == 1
        assert sorted(plain.collect()) == sorted(rows.collect())
        assert sorted(spanning.collect()) == sorted(rows.union(broken).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
