"""Readers and selection rules for the inputs: the checkout listing, later scans,
manifests and the event log."""
