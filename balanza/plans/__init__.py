"""Queries and jobs of ``(spark, folder_of_tables, ...)`` assembled from the operators."""
