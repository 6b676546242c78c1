"""Batch jobs.  Each module holds DataFrame-to-DataFrame functions and, for
each job, a ``*_job(spark, base_dir)`` entry that reads the named tables from
``base_dir`` and returns the result."""
