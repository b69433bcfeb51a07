"""Readers and writers for the directories, tables and databases that the jobs use."""
