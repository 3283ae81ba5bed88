"""Jobs: each reads the raw tables from a folder and returns a result DataFrame.

Every job takes ``(spark, base_dir)``; ``base_dir`` holds the raw tables as
``<name>.parquet``. Jobs that keep tables (utterances, quarantine, dead letters,
store batches) write them under a new run folder of the session's shared output
folder (see ``turnwise.session``) and return what they wrote, read back.
"""
