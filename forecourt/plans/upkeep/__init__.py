"""Incremental maintenance of stored tables and reports, and change history derived from the update feed."""
