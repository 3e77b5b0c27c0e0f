"""The jobs: functions of ``(spark, root)`` over a folder of profile tables,
plus the report builder they share."""
