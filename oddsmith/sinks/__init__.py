"""Writers for result files and upsert tables."""
