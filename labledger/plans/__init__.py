"""Ready-to-run jobs: each reads the raw tables of a folder and returns a report.

Every job has the signature ``job(spark, tables_dir, **parameters)`` and
returns a lazy DataFrame; nothing is collected.
"""
