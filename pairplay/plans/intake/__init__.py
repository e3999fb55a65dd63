"""Jobs that ingest raw text into typed rows and export rows as text or JSON."""
