"""Readers and writers: file tables, zip archives, waveform decoders, Parquet stores."""
