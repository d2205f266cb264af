"""I/O layer: input tables, the tender store, progress tracking, quarantine tables and file import/export."""
