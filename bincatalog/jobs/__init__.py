"""Ready-to-run jobs over a folder of Parquet tables (see ``bincatalog.sources.tables``).

Each job takes ``(spark, folder)`` plus keyword parameters with documented
defaults and returns a DataFrame.  Jobs only read the tables in ``folder``;
anything they write (snapshots, quarantine tables, stream sinks) goes to a
fresh folder under the session's checkpoint directory.
"""
