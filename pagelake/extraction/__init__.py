"""Jobs that extract fields and records from stored pages without loading a catalogue."""
