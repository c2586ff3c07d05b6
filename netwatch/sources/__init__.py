"""Readers and writers: data-folder tables, CSV and text files, the detector output, the topic."""
