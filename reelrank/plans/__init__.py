"""Batch jobs: each takes a SparkSession and the folder of the stored tables.

Every job reads the whole tables it needs, runs one lazy Catalyst plan and
returns a DataFrame. Jobs whose purpose includes storing a result write it
below the session's work folder (see :mod:`reelrank.session`) and return the
stored copy, which also cuts the lineage for later use.
"""
