"""Column renaming, ordering and tier dropping on wide frames."""

from __future__ import annotations
from iterprof.operators.columns import drop_tier_columns


def test_drop_tiers_keeps_cpu_wall_and_lookalikes(spark):
    cols = [
        "Function_(Full)", "CPU_Time_1", "CPU_Time_10", "Average_of_CPU_Time",
        "CPU_Time:Effective_Time:Poor_1", "Average_of_CPU_Time:Effective_Time:Poor",
        "Skewness_of_CPU_Time:Effective_Time:Over", "Wall_Time_Approx_1", "Overhead_1",
    ]
    df = spark.createDataFrame([tuple(range(len(cols)))], [f"c{i}" for i in range(len(cols))]).toDF(*cols)
    assert drop_tier_columns(df).columns == [
        "Function_(Full)", "CPU_Time_1", "CPU_Time_10", "Average_of_CPU_Time", "Wall_Time_Approx_1", "Overhead_1",
    ]
