"""Jobs run by a scheduler.

Most take a `Load` as their first argument, so several can share a commit: `store.run(stage_sales, sources, days)`.
Functions named `run_...` are entry points that take `Settings` and handle their own commits.
"""
