"""Batch change jobs: requests from the form log applied to the snapshot, in posting order."""
