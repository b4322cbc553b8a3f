"""End-to-end job runs, from source tables to a result, in an isolated warehouse.

Each plan takes a session and the source tables' location, starts from empty tables in a new scratch directory, and
returns what the jobs wrote. Use them to test the jobs on a new source, or to simulate a rerun or a recovery,
without modifying the real warehouse directory. The two plans that publish to a database do write to the configured
target, so point it at a non-production database.
"""
