"""Reading, writing, exporting, ingesting and merging the raw tables."""
