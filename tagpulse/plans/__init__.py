"""Whole jobs: each reads the input tables from a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir, **parameters)``; parameters default to the
analyzer's settings: top 10, 60 s windows sliding by 5 s, the 'base.json'
lexicon.
"""
