"""Small made-up inputs for rules that the tables rarely exercise."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from iterprof.operators.samples import MissingColumnError, current_records, current_totals
from iterprof.plans import report_jobs, sample_jobs
from iterprof.streaming.file_arrivals import arrivals, file_arrivals


def test_wall_time_needs_every_tier_column(spark, workdir):
    one = spark.createDataFrame([("/exports/c/q1/it1.csv", 1, 1.0, 1.0, 1.0)], "path string, batch_id long, t_poor double, t_ideal double, t_over double")
    one.write.parquet(f"{workdir}/hotspot_samples.parquet")
    for job in (report_jobs.profile_report_wall, sample_jobs.approx_wall_time):
        with pytest.raises(MissingColumnError):
            job(spark, workdir)


def test_only_the_newest_load_counts(spark):
    rows = [("p", 1, "f", 5.0), ("p", 2, "f", 1.0), ("p", 2, "f", 1.0), ("r", 1, "f", 4.0)]
    samples = spark.createDataFrame(rows, "path string, batch_id long, function_full string, cpu_time double")
    assert sorted(r.cpu_time for r in current_records(samples).collect()) == [1.0, 1.0, 4.0]
    assert current_totals(samples, ["cpu_time"], ["function_full"]).first().cpu_time == 6.0


def test_a_file_written_again_moves_the_last_arrival(spark, workdir):
    rows = [("/exports/c/q1/it1.csv", 5, "2026-01-01 00:00:00"), ("/exports/c/q1/it1.csv", 5, "2026-01-06 00:00:00")]
    listing = spark.createDataFrame(rows, "path string, length long, modified_at string")
    file_arrivals(listing.withColumn("modified_at", F.col("modified_at").cast("timestamp_ntz"))).write.parquet(workdir)
    found = arrivals(spark, workdir).first()
    assert (found.files, str(found.last_modified)) == (1, "2026-01-06 00:00:00")
