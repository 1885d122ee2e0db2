"""Market news: article ingestion, impact scoring and reporting."""
