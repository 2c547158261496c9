"""End-to-end pipelines and the runnable job catalogue."""
