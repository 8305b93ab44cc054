"""Domain jobs.  Each module holds DataFrame-level functions and, at the end,
entry points taking ``(spark, root)`` that read the landed tables under
``root`` and return the job's result DataFrame."""
