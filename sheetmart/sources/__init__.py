"""Sources and sinks: sheet tables, catalog tables, workbooks and outside databases."""
