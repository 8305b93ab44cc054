"""Readers of landed payloads and writers of warehouse tables."""
