"""Data import and export: dump files, raw messages, JSON reports and flat tables."""
