"""Preparing text corpora for training language models, as Spark jobs.

Each module holds one operation on a table of documents (or web pages) and the
saved query that applies it to a folder of tables.  Texts are read in Arrow
batches inside the tasks; everything that must meet across documents is
shuffled by Spark as hashes and counts.
"""
