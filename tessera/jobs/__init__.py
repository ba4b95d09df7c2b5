"""Ready-to-run jobs: each reads the input tables from a folder and returns its result.

Every job has the signature ``job(spark, base_dir, out_dir=None)``. ``base_dir`` holds one
Parquet folder or file per input table (``<base_dir>/<table>.parquet``). With ``out_dir``
the job also writes its files (report lines, CSV, tab-separated parts) below that folder.
Run one from the command line with ``python -m tessera.cli``.
"""
