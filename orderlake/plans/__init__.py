"""The jobs: each module builds lazy DataFrames from the raw collections.

Functions named ``*_job(spark, folder)`` read the collections of a source
folder and return the job's result; the other functions take DataFrames and
can be composed freely.
"""
