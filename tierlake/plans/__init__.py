"""Jobs and reports, grouped by domain.

Each module has functions that operate on DataFrames and a `Lake`, plus entry points of the form
`name(spark, data_dir)` that read the raw tables in `data_dir`. Entry points that write output
also take a `lake_root`. Each domain's `sql` module defines its expected results in DuckDB SQL, as
an independent reference for the tests.
"""
