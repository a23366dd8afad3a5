"""Sources (raw extracts, CSV drops, drop-file lines) and sinks."""
