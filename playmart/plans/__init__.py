"""The end-to-end jobs: lake, warehouse, hourly load, gated load, daily backfill and migration."""
