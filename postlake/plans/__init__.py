"""Query plans over the processed post table: analytics views, the query
catalogue, dashboard datasets and the batch and streaming jobs."""
