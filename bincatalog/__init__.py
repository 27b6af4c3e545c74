"""bincatalog: an incremental catalogue of Windows PE files in object storage, on PySpark.

Typical use::

    from bincatalog.sources.objects import StorageSource, targets
    from bincatalog.sources.catalog import TableCatalog
    from bincatalog.plans.ingest import ingest_files

    run = ingest_files(StorageSource(spark), targets("s3a://bucket", ["incoming"]),
                       TableCatalog(spark, "ops.file_catalog", "s3a://shared/catalog", buckets=256),
                       max_files=100, run_ts=now)

Packages: ``functions`` (column functions, the PE decoder), ``operators``
(extraction, selection, the catalogue contract), ``sources`` (object sources,
catalogue backends, table folders), ``plans`` (ingest, audits, profiles),
``streaming`` (Structured Streaming jobs) and ``jobs`` (ready-made jobs over a
folder of tables).
"""
