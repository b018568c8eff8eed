"""Jobs built from the operators.

``queries`` has one job per dimension or report, each taking
``(spark, root)``; ``stream`` and ``catalogue`` compose the capture
plans; ``lake`` keeps batch-atomic state on Parquet; ``jobs`` runs whole
phases, run-once and resume; ``live`` runs a poll cycle against the
upstream API. The ``*.sql`` files restate jobs in DuckDB for tests.
"""
