"""Scans and sinks: raw access logs, the bucket listing, label files, feature batches and reports."""
