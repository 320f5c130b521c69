"""Preparing text corpora for training language models: de-duplication, filtering, mixing and output."""
