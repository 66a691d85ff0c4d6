"""Named jobs. Each is a function ``(spark, folder) -> DataFrame`` over the tables in ``folder``."""
