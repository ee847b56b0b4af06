"""Quarterly market statistics for insurance-company balance-sheet filings, on Apache Spark.

``functions`` holds column expressions, ``sources`` typed readers and file
formats, ``operators`` the DataFrame-to-DataFrame building blocks, ``plans``
the queries and jobs over a folder of tables, and ``streaming`` the
continuous extract ingest.  ``python -m balanza`` runs the period jobs.
"""
