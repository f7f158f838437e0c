"""Writers for Parquet and JDBC targets."""
