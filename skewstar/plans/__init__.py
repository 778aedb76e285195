"""End-to-end jobs.  Each takes ``(spark, base_dir)`` -- a folder holding the
star schema's Parquet tables -- plus optional parameters, and returns a
DataFrame.  Jobs that write tables take their output folder as a parameter and
return what they wrote, read back.

Where a job's result can be stated exactly in SQL, the module carries that
statement as a constant named ``<JOB>_SQL``: plain SQL over the tables under
their own names, used to cross-check the job in another engine.
"""
