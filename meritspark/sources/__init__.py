"""Sources and sinks: roster, account store, tables folder, CSV exports."""
