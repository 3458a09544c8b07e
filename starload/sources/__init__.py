"""Sources and sinks: CSV files, stored HTML pages and the warehouse catalog."""
