"""Jobs: functions of (spark, source_dir) that read the raw logs under
``source_dir`` (``intakes.parquet``, ``outcomes.parquet``, ``export_lines.parquet``)
and run an operator chain.  Jobs whose purpose is to publish a table write it
under the session's table root and return it read back."""
