"""End-to-end jobs: raw-to-silver loads, gold build and report queries over a data directory."""
