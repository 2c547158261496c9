"""Sources and sinks: stored tables, CSV files and exports, binary files, catalog tables."""
