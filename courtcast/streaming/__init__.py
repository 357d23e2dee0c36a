"""Incremental and streaming maintenance of season statistics."""
