"""Structured Streaming jobs: continuous loads, quarantine of rejected files, a live weekly mart."""
