import re
import time

from reelspark.llm.common import stored


def shuffled(spark) -> set[str]:
    """The shuffles that have files on this machine's disk."""
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return set(re.findall(r"shuffle_\d+", blocks.getAllFiles().mkString(" ")))


def test_what_was_shuffled_for_a_table_goes_once_it_is_written(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, value = shuffled(spark), spark.conf.get(setting)
    table = stored(spark.range(1000).repartition(3, "id"), "numbers")
    time.sleep(0.5)  # the files go in the background
    assert shuffled(spark) <= before and spark.conf.get(setting) == value
    assert table.count() == 1000
