"""Readers and writers: export files, the versioned archive and report sinks."""
