"""Jobs: functions of ``(spark, folder)`` that read the tables stored under ``folder`` and run
an operator or a multi-step job on them."""
