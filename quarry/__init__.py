"""quarry: batch and streaming data jobs on Spark DataFrames.

Operators live in ``quarry.operators`` (DataFrame -> DataFrame transforms that work on
batch and streaming input alike), column helpers in ``quarry.functions``, readers and
writers in ``quarry.sources``, stream runners in ``quarry.streaming`` and whole jobs,
each taking ``(spark, data_dir)``, in ``quarry.plans``.
"""

__version__ = "0.1.0"
