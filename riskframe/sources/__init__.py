"""Sources and sinks: Parquet tables, raw CSV loads, JDBC, rate pages and the feature store."""
