"""Cleaning, profiling and end-to-end report jobs for the wide raw extract."""
