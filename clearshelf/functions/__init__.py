"""Reusable column expressions for the catalogue's rules: keys, licences, CSV, JSON and XML."""
