"""Jobs and reports. Each takes (spark, data_dir, output_dir=None, ...) and returns a DataFrame.

`data_dir` holds the input tables. Jobs write to `output_dir`, and tables already written there take
precedence over the inputs; see `fundamill.sources.store.Store`. The DuckDB query `NAME.sql` next to
a plan is an independent reference implementation that the tests compare against.
"""
