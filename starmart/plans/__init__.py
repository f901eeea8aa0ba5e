"""The batch pipeline: source file ingestion, star schema build and end-to-end orchestration."""
