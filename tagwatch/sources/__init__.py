"""Reading and writing the project's tables: events, landing lines, the check log, the mart, CSV exports."""
