"""The named jobs, each a function ``(spark, data_dir, **parameters) -> DataFrame``.

Modules group them by subject: ``scans``, ``sizing``, ``validation``,
``payloads``, ``updates``, ``loads``, ``layout``, ``translog`` and ``events``.
Where SQL can state a job's result, ``sql/<job>.sql`` holds it (DuckDB
dialect) and ``expected.expected_queries()`` returns them.
"""
