"""Readers and writers: input tables, line files, archives, topic lists."""
