"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames; `corpus_pipeline.py` at the top of
the repository chains five of them into one corpus-cleaning job.
"""
