"""Inputs and outputs: table readers, feed parsing and quarantine, lexicon files, text sinks."""
