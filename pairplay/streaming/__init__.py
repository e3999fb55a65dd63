"""Streaming jobs that incrementally update a stored result as input files arrive.

``source`` is a data folder or the landing folder for incoming files. ``output`` is the job's own folder,
holding its result and checkpoint; a job restarted with the same ``output`` resumes where it stopped and
processes every file exactly once. By default a job processes all available files and returns the stored
result. With ``poll_seconds`` it keeps polling for new files.

Files are either Parquet with the input's declared schema or plain text. If ``file_format`` is not set, it is
inferred from the first file. Text files are numbered in ingestion order to derive ``pos``. A single-file source
is replayed once. More single files may be ingested into the same ``output``, but an ingested one must not change.

No job uses a watermark, so input is never dropped by one for being late or lacking a timestamp.
"""
