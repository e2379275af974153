"""Product analytics and experiment evaluation as Spark jobs.

Reports are plain ``DataFrame -> DataFrame`` functions in ``pulsekit.operators``;
runnable jobs of ``(spark, tables_dir)`` are in ``pulsekit.plans.jobs``.
"""
