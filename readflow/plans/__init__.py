"""Jobs that compose operators, quarantine invalid records, and write outputs and reports."""
