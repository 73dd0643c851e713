"""Readers and writers: raw extracts in, warehouse tables and reports out."""
