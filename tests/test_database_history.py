"""A history filled capture by capture equals one filled at once, whatever the order."""

import os
import random

from fleetpulse.operators.database_history import add_captures, read_history
from fleetpulse.plans.catalog import database_history
from fleetpulse.session import work_dir


def test_order_and_repeats_of_captures_do_not_matter(spark, odd_dir):
    catalog = spark.read.parquet(os.path.join(odd_dir, "database_catalog.parquet"))
    days = sorted(r[0] for r in catalog.selectExpr("date(captured_at)").distinct().collect())
    random.Random(3).shuffle(days)
    table = work_dir(spark, "history-test") + "/periods"
    for day in [*days, days[0]]:
        add_captures(spark, catalog.filter(f"date(captured_at) = '{day}'"), table)
    got = sorted(map(str, read_history(spark, table).collect()))
    assert got == sorted(map(str, database_history(spark, odd_dir).collect()))
