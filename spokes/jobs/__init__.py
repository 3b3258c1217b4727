"""One entry per job, taking ``(spark, data_dir)``.

``data_dir`` is the folder holding the extracts as ``<table>.parquet``.
Jobs that store tables write under the shared folder named by the
session's ``spark.checkpoint.dir`` (see :mod:`spokes.session`) unless an
output folder is passed.
"""
