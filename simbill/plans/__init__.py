"""Multi-step jobs: loads, appends, upserts and the full refresh run."""
