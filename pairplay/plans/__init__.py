"""Batch jobs. Each takes a SparkSession and a ``source`` path and returns a DataFrame.

``source`` is a data directory (see ``pairplay.sources.tables``); a job that reads a single input also
accepts the path to that input. Common options:

``output``
    Where the job writes its results. Defaults to a scratch directory that exists for the lifetime of
    the application. Jobs never delete or overwrite pre-existing data.
``strict``
    Fail on a malformed line before anything is written, instead of skipping or quarantining it.
``play_table``
    The listening history to use: ``play_counts``, the raw ``play_lines``, or the ``training_table``, which has
    canonical ids and is stored alongside the models. A missing table is an error; there is no fallback.
``quarantine``
    The table that stores rejected lines with their position and rejection reason.
"""
