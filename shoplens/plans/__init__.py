"""End-to-end jobs: each reads the shop's feeds from a folder and returns a result DataFrame."""
