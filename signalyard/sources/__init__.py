"""Readers and writers: data-folder tables, topic archives, Avro archives and keyed sinks."""
