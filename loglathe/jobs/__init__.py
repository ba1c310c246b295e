"""Runnable jobs. Each takes a SparkSession and paths, and is also a subcommand of ``python -m loglathe``.

Jobs with a ``progress`` checkpoint directory are streaming jobs and resume from it when rerun.
"""
