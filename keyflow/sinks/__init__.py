"""Writers for topic folders, text files and JSON lines, batch and streaming."""
