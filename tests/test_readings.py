"""The reading archive must not depend on how its messages are divided into loads."""

import os

from pingroute.operators import readings
from pingroute.plans import archive
from tests.conftest import data_dir
from tests.helpers import spark_rows


def test_portions_in_any_order_give_the_archive_of_one_load(spark, scratch):
    base = data_dir("odd")
    whole = spark_rows(archive.ping_archive_load(spark, base))
    messages = spark.read.parquet(f"{base}/ping_messages.parquet")
    root = os.path.join(scratch, "archive")
    for portion in (2, 0, 2, 1):
        readings.load_messages(spark, messages.where(f"pmod(hash(msg_id), 3) = {portion}"), root)
    assert spark_rows(readings.read_archive(spark, root)) == whole
    aside = spark.read.parquet(os.path.join(root, "set_aside"))
    assert aside.count() == aside.select("msg_id").distinct().count() > 0
    keys = readings.read_archive(spark, root).select(readings.reading_key().alias("k"))
    assert keys.count() == keys.distinct().count() == len(whole)
