"""Readers and writers for input tables, CSV files and lines, versioned outputs and manifests."""
