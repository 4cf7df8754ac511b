"""Ready-made jobs: each reads the stored tables under a root folder and returns a result.

Every function takes ``(spark, root)`` and keyword parameters with the defaults a
dashboard or daily run uses. They only compose operators from ``tickbook.operators``,
``tickbook.sources`` and ``tickbook.streaming``.
"""
