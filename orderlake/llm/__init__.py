"""Corpus preparation for language-model training: filters, deduplication, mixing, packing, scoring.

Every module holds one operator: functions over DataFrames with documented
parameters, and one ``*_job(spark, folder)`` that applies the operator to a
whole source folder. Texts are read inside tasks as Arrow batches and handled
with numpy; Spark does the partitioning, shuffling and aggregation.
"""
