"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables.

A raw-table folder holds ``survey_answers.parquet``, ``survey_deliveries.parquet`` and
``economic_accounts.parquet``.  Jobs that need the model load it once per input version into
the output folder (``cesta.output.dir``, or a folder below the checkpoint folder) and read it
from there afterwards.
"""
