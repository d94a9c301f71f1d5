"""Writers for transactional Parquet tables, named CSV and zip files, and database upserts."""
