"""Table readers, landed vendor files and the snapshot store."""
