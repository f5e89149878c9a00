"""Batch jobs. Each module has a companion `_sql` module with the reference SQL used by the tests."""
