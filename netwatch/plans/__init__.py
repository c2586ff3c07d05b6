"""Jobs of ``(spark, folder)`` that compose the operators over a data folder's tables."""
