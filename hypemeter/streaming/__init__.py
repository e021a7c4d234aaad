"""Incremental daily jobs over line streams, closing each day once its lateness bound passes."""
