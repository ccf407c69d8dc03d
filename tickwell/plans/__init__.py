"""Jobs over a folder of tables: the model graph, ingestion, publishing, snapshots and named jobs."""
