"""Readers and writers: the input folder, control tables, catalog tables and
uploaded landing files."""
