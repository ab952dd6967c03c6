"""Data sources and sinks: landing files, stored tables and exports."""
