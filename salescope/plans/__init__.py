"""End-to-end jobs: reports over delivered inputs, stored refreshes and incremental merges."""
