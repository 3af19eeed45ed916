"""Ingestion jobs: plan API requests, decode responses, register sites and load readings into the store."""
